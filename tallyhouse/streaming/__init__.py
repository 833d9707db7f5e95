"""Structured Streaming jobs that incrementally update a state store as files arrive."""
