"""Column expressions built from Spark's native functions (no Python in the row path)."""
