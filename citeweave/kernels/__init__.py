"""Vectorised NumPy kernels that process one bounded batch of rows.

Spark handles partitioning, shuffling and batch sizing. These kernels replace only per-pair array
expressions, which Spark would evaluate one element at a time.
"""
