"""Fraud marts and trends."""
