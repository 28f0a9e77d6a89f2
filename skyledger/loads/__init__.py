"""Batch load of both JSON feeds into five flat tables."""
