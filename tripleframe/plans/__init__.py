"""Prebuilt jobs. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Jobs that write output use a new folder under ``spark.checkpoint.dir``. Each group of jobs is stored
alongside its R2RML mappings and ``.sql`` files with the equivalent DuckDB queries.
"""
