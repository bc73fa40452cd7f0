"""Batch jobs: each reads folders or DataFrames, applies operators and writes its result."""
