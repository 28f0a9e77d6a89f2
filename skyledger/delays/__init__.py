"""Delay counts and punctuality reports from the schedule feed."""
