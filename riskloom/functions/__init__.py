"""Column expression builders, most of which return SQL strings, and helpers for using NumPy inside tasks."""
