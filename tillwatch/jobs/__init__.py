"""Batch jobs that read sources, persist results and log a report. Each is safe to rerun after an interruption."""
