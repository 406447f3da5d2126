"""Jobs: each takes a SparkSession and a source folder and returns a DataFrame."""
