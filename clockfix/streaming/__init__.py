"""Structured Streaming jobs over append-only observation logs."""
