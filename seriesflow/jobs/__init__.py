"""Batch jobs. Each takes its inputs as DataFrames, writes its results and reports, and is safe to rerun."""
