"""Relational operators over ride, fare and demo feeds.

Each operator is a function from DataFrames to a DataFrame, expressed with
Spark SQL column expressions, joins, aggregations and window functions so
that Catalyst can prune, push down and distribute it.
"""
