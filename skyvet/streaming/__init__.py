"""Structured Streaming jobs that accept arbitrarily late data and produce the same results across restarts."""
