"""Tests for the billing library."""
