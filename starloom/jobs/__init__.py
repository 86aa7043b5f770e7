"""Named jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the feed as Parquet tables (``feed_files``, ``feed_rows``,
``feed_late``). Jobs that write (layouts, incremental loads) put their output
in a fresh folder under the session's ``spark.checkpoint.dir``.

Many modules here also define reference SQL (``*_SQL`` constants) over the
same tables, as DuckDB text: the tests compare each job with it.
"""
