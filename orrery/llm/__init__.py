"""Preparation of training text: search, deduplication, filters, tokens, packing, archives.

Every module holds one operator with its own interface on DataFrames and the
job that applies it to a folder of tables.  Columns the operators do not need
pass through or are ignored, as each docstring says.
"""
