"""Transformations from DataFrames to DataFrames. Some first run a small job to measure their input."""
