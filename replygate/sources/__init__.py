"""Data sources and sinks: shared folders, tables, topics, CSV deliveries and JDBC."""
