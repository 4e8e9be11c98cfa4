"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface: DataFrames in,
DataFrames out.  ``queries`` applies them to a folder of tables.
"""
