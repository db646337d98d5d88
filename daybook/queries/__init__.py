"""Predefined queries that run the library against a folder of input tables.

Every public function in the topic modules takes `(spark, folder)` and returns a DataFrame. It reads
its inputs from `<folder>/<name>.parquet`, writes any output to a new working directory, and uses
the dates in `scenario`. Each topic module has a matching `<topic>_sql` module of equivalent DuckDB
queries, which the tests use as the reference.
"""
