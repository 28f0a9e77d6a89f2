"""Base logical plans shared across jobs: current flights, track points and registry entries."""
