"""Operators for preparing training text at scale: deduplication, filtering, scanning and mixing.

Every operator takes DataFrames, uses only the columns it names and returns a new DataFrame, so
further columns of the input never clash with its own.  Nothing outside this package imports it.
"""
