"""Batch jobs, each a function of (spark, tables folder) returning a DataFrame."""
