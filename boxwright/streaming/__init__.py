"""Structured Streaming jobs that incrementally update stores and reports as input arrives."""
