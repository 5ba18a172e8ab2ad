"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, words are delimited by ASCII whitespace, null text is treated as
empty, and output columns overwrite existing columns of the same name.
"""
