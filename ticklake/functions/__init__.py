"""Column expressions. All use built-in Spark functions, so they work in both batch and streaming queries."""
