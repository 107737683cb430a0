"""Structured Streaming jobs. Output is independent of arrival order, batch sizes and restarts."""
