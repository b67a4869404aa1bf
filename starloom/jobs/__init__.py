"""Runnable jobs: each takes a SparkSession and the folder holding the landed raw
tables (``<name>.parquet``) and returns the job's result as a DataFrame."""
