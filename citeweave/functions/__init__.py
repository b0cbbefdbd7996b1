"""Column expressions. All use built-in Spark SQL functions, except those in :mod:`citeweave.functions.packed`."""
