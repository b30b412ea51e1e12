"""Column expressions, all evaluated by Spark's built-in functions."""
