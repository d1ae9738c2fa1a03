"""Data profiling, distributions and fraud patterns."""
