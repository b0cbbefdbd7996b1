"""Reusable DataFrame transformations. They read no input paths and accept any DataFrame with the required columns."""
