"""Jobs that match position reports to scheduled flights."""
