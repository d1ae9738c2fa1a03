"""Fraud classifiers: features, splits, training, validation and explanations."""
