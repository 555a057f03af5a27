"""Column expressions using built-in Spark functions, and a few executor-side NumPy helpers."""
