"""Readers that turn tables, folders and text formats into typed DataFrames."""
