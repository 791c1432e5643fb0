"""Named jobs: each function takes a SparkSession and a folder of tables and
returns the DataFrame of one report, page or table."""
