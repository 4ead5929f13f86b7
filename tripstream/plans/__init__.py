"""End-to-end jobs: read the feeds from a data folder, run operators, write results.

Every job takes ``(spark, data_dir)`` and optional output folders, and
returns its result as a DataFrame.  Jobs that write read their table back,
so the returned DataFrame is the durable output rather than a lineage that
would be recomputed.
"""
