"""Predefined queries. Each takes a SparkSession and a directory of raw Parquet tables, and returns a DataFrame."""
