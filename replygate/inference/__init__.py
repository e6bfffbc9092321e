"""Distributed model inference: clients, retry policy and reply persistence."""
