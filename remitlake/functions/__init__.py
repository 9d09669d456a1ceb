"""Column expressions for parsing raw values, exact monetary arithmetic and partition paths."""
