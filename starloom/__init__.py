"""starloom: dimensional modelling on Spark.

Turns wide, untyped sales feeds (headed CSV exports, or their Parquet copies)
into a typed star/snowflake warehouse: lookup dimensions, a city hierarchy,
business-key and hash-key entity dimensions, a calendar and a sales fact,
plus the integrity checks, profiling and reports that go with them.

Sub-packages:
    functions  Column expressions: trimming, blank handling, strict casts, keys.
    operators  DataFrame operators: dedupe, dense ids, lookups, checks, profiling.
    sources    CSV ingest, load-order numbering, resumable staging, table writes.
    streaming  Continuous ingest of landing export files.
    plans      The sales model and the jobs that build and extend the warehouse.
    jobs       One function per named query, taking (spark, folder).
"""

__version__ = "0.1.0"
