"""Parquet and JDBC sinks whose writes are safe to interrupt and retry."""
