"""Staged rows from the Parquet copy of the feed.

The feed tables hold the same records as the CSV exports: ``feed_rows`` (main
delivery) and ``feed_late`` (late delivery) carry ``source_file`` and
``line_no``; ``feed_files`` is the manifest with each file's ``load_seq``.
Staging keeps the listed files of one batch and numbers their records 1..N by
(load_seq, line_no), exactly as staging the CSV files would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.sequence import with_running_total, with_sequence_id
from starloom.sources.feed_schema import FEED_COLUMNS

STAGED_COLUMNS = ("row_id", "source_file", "line_no", "load_seq", *FEED_COLUMNS)

FILES_TO_SEND = 1_000_000


@dataclass(frozen=True)
class FeedTables:
    """The three feed tables of one delivery folder."""

    files: DataFrame
    rows: DataFrame
    late: DataFrame


def read_feed_tables(spark: SparkSession, folder: str) -> FeedTables:
    """Load ``feed_files``, ``feed_rows`` and ``feed_late`` from a folder of Parquet tables."""
    folder = folder.rstrip("/")
    return FeedTables(
        files=spark.read.parquet(f"{folder}/feed_files.parquet"),
        rows=spark.read.parquet(f"{folder}/feed_rows.parquet"),
        late=spark.read.parquet(f"{folder}/feed_late.parquet"),
    )


def stage_records(records: DataFrame, manifest: DataFrame, batch: str, start: int = 1) -> DataFrame:
    """Number the records of ``batch``'s listed files from ``start`` by (load_seq, line_no).

    When every file's line numbers run 1..n (a record's line_no is its
    position in the file), a record's row id is its file's offset in load
    order plus its line number: only the per-file totals (one row per file)
    are ranked and sent to the records, which never leave their partitions.
    Spark would judge the totals by the size of the records they sum up, and
    shuffle a large feed to meet them; only for more than ``FILES_TO_SEND``
    files is that left to it. Feeds whose line numbers have gaps are numbered
    by a global ordered pass.
    """
    listed = manifest.where(F.col("batch") == batch).select(
        F.col("file_name").alias("source_file"), "load_seq"
    )
    few = listed.count() <= FILES_TO_SEND
    if few:
        listed = F.broadcast(listed)
    rows = records.join(listed, "source_file")
    per_file = rows.groupBy("source_file", "load_seq").agg(
        F.count(F.lit(1)).alias("_records"),
        F.min("line_no").alias("_first_line"),
        F.max("line_no").alias("_last_line"),
    )
    per_file = with_running_total(per_file, ["load_seq"], "_records", "_offset")
    gaps = per_file.where((F.col("_first_line") != 1) | (F.col("_last_line") != F.col("_records")))
    if gaps.isEmpty():
        offsets = per_file.select("source_file", "_offset")
        if few:
            offsets = F.broadcast(offsets)
        numbered = rows.join(offsets, "source_file").withColumn(
            "row_id", (F.lit(start - 1) + F.col("_offset") + F.col("line_no")).cast("bigint")
        )
    else:
        numbered = with_sequence_id(rows, ["load_seq", "line_no"], "row_id", start=start, reuse_input=False)
    return numbered.select(*STAGED_COLUMNS)


def listed_records(records: DataFrame, manifest: DataFrame, batch: str) -> DataFrame:
    """The records of ``batch``'s listed files, unnumbered (for jobs that never use row ids)."""
    listed = manifest.where(F.col("batch") == batch).select(F.col("file_name").alias("source_file"))
    return records.join(listed, "source_file", "left_semi")


def main_records(feed: FeedTables) -> DataFrame:
    """The main delivery's records as staged, without row ids."""
    return listed_records(feed.rows, feed.files, "main")


def staged_main(feed: FeedTables) -> DataFrame:
    """The staged main delivery: row_id 1..N in load order plus lineage and the 50 columns."""
    return stage_records(feed.rows, feed.files, "main")
