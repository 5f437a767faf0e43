"""Structured Streaming jobs over arriving encounter and charge-line files."""
