"""Streaming jobs, replayed over the archived tables."""
