"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory holds Parquet tables named ``<table>.parquet``; the README describes them. Each module has a
companion ``<module>_sql`` with equivalent DuckDB SQL, and the tests compare their results.
"""
