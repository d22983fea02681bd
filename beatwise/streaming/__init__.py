"""Structured Streaming versions of the landing and upkeep jobs."""
