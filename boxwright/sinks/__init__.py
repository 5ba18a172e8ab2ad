"""Idempotent writers for tables, named files and stores."""
