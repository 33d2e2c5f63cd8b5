"""Batch jobs and reports over an archive folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an ``output``
folder, which defaults to a new temporary folder. The ``*_sql`` modules define equivalent DuckDB queries,
which the tests use as reference implementations.
"""
