"""Batch jobs. Each takes its input as DataFrames and writes to a lakehouse."""
