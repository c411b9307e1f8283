"""Incremental-load operators and dimension lookups."""
