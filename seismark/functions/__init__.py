"""Column expressions used by the analyses."""
