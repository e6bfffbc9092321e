"""Subcommands for ``replygate.cli``. Each module registers its commands and their options in ``add_commands``."""
