"""Batch jobs that update a state store, each committing its tables atomically."""
