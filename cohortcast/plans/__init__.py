"""Predefined queries. Each takes a SparkSession and the inputs, or their directory, and returns a DataFrame."""
