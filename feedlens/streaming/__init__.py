"""Structured Streaming jobs: counts, joins, user state and continual refits."""
