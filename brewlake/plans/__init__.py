"""Named warehouse queries and batch jobs.

Each query function takes ``(spark, data_dir)``, where ``data_dir`` holds the
raw tables as ``<name>.parquet``, and returns a lazy DataFrame. Where a
query's result can be stated in plain SQL, the module holds that statement as
a constant next to the query; the tests run it with DuckDB over the same
files and compare.
"""
