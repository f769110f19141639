"""Batch jobs. Each takes a SparkSession and the source data directory, and returns its result.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB reference queries for the tests.
"""
