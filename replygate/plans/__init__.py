"""Batch jobs that write to tables and topics. Each can be rerun after an interruption."""
