"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Most modules have a companion
``*_sql`` module with equivalent DuckDB SQL; the tests compare their results.
"""
