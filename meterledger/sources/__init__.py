"""Readers for the usage log, and readers and writers for the published tables."""
