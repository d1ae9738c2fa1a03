"""Structured Streaming jobs for the live feed, live risk scores and incoming CSV files."""
