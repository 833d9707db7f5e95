"""Table I/O: schemas, extracts, state stores and scratch storage."""
