"""Readers and writers for raw text files, the Parquet catalog and incrementally updated tables."""
