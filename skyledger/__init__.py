"""Flight schedule and aircraft position analytics on Spark."""

__version__ = "0.1.0"
