"""Batch jobs that compose operators over the input tables in a data directory.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also accept an
`output_dir`, which defaults to a new directory in shared storage. Each module has a matching `*_sql.py`
with equivalent DuckDB queries, which the tests use as the reference for job results.
"""
