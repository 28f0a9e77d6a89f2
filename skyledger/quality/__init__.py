"""Data quality checks for data loss and invalid values in the feeds."""
