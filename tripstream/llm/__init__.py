"""Operators that prepare text collections for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to stored tables.  Nothing else in the library
imports this package.
"""
