"""Predefined queries over a catalog directory.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output
also accept a ``store`` directory, where the output is persisted and from which streams and updates resume;
by default they write to the application's scratch directory. Where a result can be expressed in SQL, the
corresponding ``*_sql`` module provides an independent DuckDB reference query for the tests.
"""
