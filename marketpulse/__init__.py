"""marketpulse: housing-market analytics on Spark.

The package compares one company's listings with the whole market from a daily activity
feed, and answers listing-cohort questions (homes listed per month and market, share with
an offer, distinct visitors in the first week). Every operator is a lazy DataFrame
transformation built from Spark's own expressions, so Catalyst can push filters into the
scans, prune columns and plan partial aggregation before each shuffle.

Layout:

- ``functions``: Column builders (parsing, ratios, calendar periods, labels).
- ``sources``: table readers with declared schemas and CSV/Parquet sinks.
- ``operators``: DataFrame -> DataFrame building blocks (ingest, metrics, trends,
  cohorts, data quality, profiling, reports, forecasts).
- ``plans``: named end-to-end jobs taking ``(spark, base_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and cohort jobs.
"""

__version__ = "0.1.0"
