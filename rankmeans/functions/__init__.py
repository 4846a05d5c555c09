"""Column expressions, and NumPy helpers for processing blocks of high-dimensional points within tasks."""
