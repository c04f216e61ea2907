"""Queries for every library output. Each is a function of ``(spark, folder)`` that returns a DataFrame.

``folder`` contains the input tables as ``NAME.parquet``. A query that wraps a job runs it with a scratch
output folder and returns the written data. Most queries have an accompanying ``.sql`` file with a
reference implementation in DuckDB SQL; the tests compare the two results.
"""
