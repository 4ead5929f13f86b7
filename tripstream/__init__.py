"""tripstream: event-stream analytics for a city taxi service on Apache Spark.

The package turns raw ride and fare feeds into cleansed, enriched and
aggregated tables: geofencing, grid cells, ride/fare enrichment, hourly tip
leaders, long-ride alerts, watermark and late-data handling, sessions and
running aggregates.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans and distributes
the work; the few operators that must follow arrival order run as
Structured Streaming queries.

Layout:
    sources    typed readers for the feeds, sinks and text export
    functions  column expressions (geo grid, distance, time, text formats)
    operators  reusable relational operators (dedup, joins, windows, ...)
    plans      end-to-end jobs that read feeds and produce result tables
    streaming  Structured Streaming forms of the jobs and a replay driver
"""

__version__ = "0.1.0"
