"""Batch jobs that read input paths and write output directories or update stored tables."""
