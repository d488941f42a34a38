"""Structured Streaming jobs over raw files landing one by one."""
