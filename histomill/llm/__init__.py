"""Operators that turn a raw text corpus into training data for language models.

Operators that add columns overwrite input columns of the same name and preserve all others.
Operators that return a new table ignore any input columns they do not use.
"""
