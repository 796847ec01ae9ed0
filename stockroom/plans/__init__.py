"""Jobs: each takes a SparkSession and the folder holding the tables as
``<name>.parquet`` (plus keyword parameters) and returns a DataFrame."""
