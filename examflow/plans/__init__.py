"""Named end-to-end jobs. Each takes a SparkSession and the folder that
holds the input tables (``<name>.parquet``) and returns a DataFrame."""
