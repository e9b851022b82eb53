"""Named end-to-end jobs: each takes a SparkSession and a folder of tables."""
