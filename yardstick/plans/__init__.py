"""Jobs a user runs: each takes a SparkSession and the folder holding the
tables (``<name>.parquet``) and returns a lazy DataFrame."""
