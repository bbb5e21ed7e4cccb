"""Column expressions, and the NumPy helpers that tasks run on Arrow batches of shapes."""
