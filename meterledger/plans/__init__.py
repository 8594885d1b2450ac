"""Batch jobs that update the published tables."""
