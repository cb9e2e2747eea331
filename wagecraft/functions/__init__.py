"""Column expressions not built into Spark, and helpers for Arrow batches."""
