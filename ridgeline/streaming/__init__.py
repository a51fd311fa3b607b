"""Structured Streaming jobs with exactly-once table outputs."""
