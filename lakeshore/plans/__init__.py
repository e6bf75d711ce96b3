"""Named queries over a directory of exported tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new lakehouse in the session's shared directory and read the result back. Each module has a matching
``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
