"""Readers for the raw JSON feeds and the archived tables."""
