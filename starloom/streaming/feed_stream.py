"""Structured Streaming ingest of export files landing in a folder.

The file source reads new CSV files with the fixed 50-column text schema and
remembers, in the checkpoint kept beside the output, which files it has
handed out. Each micro-batch numbers the records of its files (a file is one
split, so positions come straight from the scan), writes them into a fresh
attempt folder, and then appends (batch id, attempt) to a commit log. A
batch replayed after a restart holds the same files and writes a new
attempt; readers take exactly one committed attempt per batch id, so each
file is appended exactly once and nothing is deleted. Files are taken
whenever they land, whatever their names or order.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.csv_feed import NULL_TOKEN, _file_name
from starloom.sources.feed_schema import FEED_COLUMNS, FEED_SCHEMA

COMMIT_SCHEMA = "batch_id bigint, attempt string"


def _data_path(output_dir: str) -> str:
    return posixpath.join(output_dir, "data")


def _commits_path(output_dir: str) -> str:
    return posixpath.join(output_dir, "_commits")


def number_batch(batch: DataFrame) -> DataFrame:
    """source_file, line_no and the 50 columns for one micro-batch of whole files.

    Only one small row for each file of the batch is sent around; the records stay where they are read.
    """
    scanned = batch.withColumn("_scan_pos", F.monotonically_increasing_id())
    firsts = scanned.groupBy("source_file").agg(F.min("_scan_pos").alias("_first_pos"))
    return scanned.join(F.broadcast(firsts), "source_file").select(
        "source_file",
        (F.col("_scan_pos") - F.col("_first_pos") + 1).cast("bigint").alias("line_no"),
        *FEED_COLUMNS,
    )


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting ``landing_dir`` into ``output_dir`` (checkpoint at ``output_dir/_checkpoint``).

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running with ``processing_time`` triggers.
    """
    reader = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(landing_dir).select(_file_name().alias("source_file"), *FEED_COLUMNS)

    data_path = _data_path(output_dir)
    commits_path = _commits_path(output_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        target = posixpath.join(data_path, f"batch_id={batch_id}", f"attempt={attempt}")
        number_batch(batch).write.mode("errorifexists").parquet(target)
        commit = batch.sparkSession.createDataFrame([(int(batch_id), attempt)], COMMIT_SCHEMA)
        commit.write.mode("append").parquet(commits_path)

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", posixpath.join(output_dir, "_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Everything the stream has appended: source_file, line_no and the 50 columns.

    One committed attempt per batch id is read (replays hold the same records).
    """
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(output_dir))
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    data = spark.read.parquet(_data_path(output_dir))
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").select("source_file", "line_no", *FEED_COLUMNS)
