"""Structured Streaming jobs.

Each job stores its checkpoint and output under one ``folder`` and resumes from there without data
loss or duplicates. Events may arrive arbitrarily late, so no job uses a watermark that could drop
them. ``start`` processes the available data and stops, or keeps running if given a trigger interval.
"""
