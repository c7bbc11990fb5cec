"""Batch jobs and reports. Each takes a SparkSession and an input directory and returns a DataFrame."""
