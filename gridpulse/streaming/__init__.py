"""Structured Streaming jobs over the reading feed and the job log."""
