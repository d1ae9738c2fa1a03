"""Model performance and feature drift monitoring."""
