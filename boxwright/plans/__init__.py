"""Batch jobs. Each takes DataFrames and an output path, writes its outputs and returns a report."""
