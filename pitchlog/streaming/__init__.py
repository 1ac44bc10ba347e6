"""Structured Streaming jobs: inbox loads, running status counts, first-arrival tables."""
