"""Column expressions for string parsing, UTC time arithmetic, coordinates and status arrays."""
