"""The named queries: each function takes ``(spark, root)`` and returns a DataFrame."""
