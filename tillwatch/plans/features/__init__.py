"""Feature engineering and preprocessing."""
