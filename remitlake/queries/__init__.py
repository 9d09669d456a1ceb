"""Entry points for all jobs and reports, each taking a Spark session and a folder of Parquet extracts.

Queries that write data use a new lake under `spark.checkpoint.dir` and return the output read back
from it. The `*_sql` modules provide equivalent DuckDB reference queries for testing.
"""
