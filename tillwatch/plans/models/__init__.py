"""Classifier training, validation and explainability."""
