"""Structured Streaming forms of the jobs and an arrival-order replay driver.

Streams read a landing folder of Parquet files.  :mod:`replay` fills that
folder from a stored feed in arrival order, a slice at a time, so the same
streaming queries that would run against a live landing folder can be
exercised end to end against the stored tables.
"""
