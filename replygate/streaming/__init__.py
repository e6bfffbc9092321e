"""Structured Streaming jobs: the worker, the gate, the persisters, filters and monitors."""
