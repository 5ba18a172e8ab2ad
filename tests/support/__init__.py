"""Synthetic test data and naive reference implementations used to verify the jobs."""
