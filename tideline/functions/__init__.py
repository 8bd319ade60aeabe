"""Column functions and user functions (scalar, table and aggregate)."""
