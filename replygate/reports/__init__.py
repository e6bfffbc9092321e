"""Read-only analyses of replies, models, calls, traffic and the answer store."""
