"""Structured Streaming jobs over a landing directory. Each resumes after a restart with exactly-once semantics."""
