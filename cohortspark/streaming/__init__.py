"""Structured Streaming jobs that maintain study tables as extracts arrive."""
