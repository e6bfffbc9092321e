"""Column expressions for text, timestamps, JSON fields, ids and token overlap."""
