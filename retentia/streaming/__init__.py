"""Structured Streaming jobs over the scoring-service request log."""
