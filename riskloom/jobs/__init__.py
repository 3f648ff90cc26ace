"""Batch job entry points. Each takes input and output paths and persists its results."""
