"""Batch job entry points. Each takes a SparkSession and its input and output locations."""
