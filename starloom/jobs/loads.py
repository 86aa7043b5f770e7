"""Incremental load jobs: the main delivery is published, then the late one on top of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import sales_model as M
from starloom.plans.late_batch import added_members, load_late_records
from starloom.plans.staging import FeedTables, read_feed_tables, stage_records, staged_main
from starloom.plans.warehouse import current_run, new_run_folder, publish, read_marker, read_tables, stage_to_table
from starloom.runtime import scratch_path
from starloom.streaming.sales_stream import read_table, start_sales_stream


def publish_main(spark: SparkSession, folder: str, root: str) -> None:
    """Publish the main delivery as the first version of the warehouse in ``root``."""
    run = new_run_folder(root)
    feed = read_feed_tables(spark, folder)
    publish(spark, stage_to_table(staged_main(feed), run), run, listed_files(feed, "main"))


def listed_files(feed: FeedTables, batch: str) -> list[str]:
    """Names of a delivery's files, as its manifest lists them."""
    return [r["file_name"] for r in feed.files.where(F.col("batch") == batch).select("file_name").collect()]


def publish_late(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Add those files of the late delivery that the warehouse in ``root`` lacks; returns the facts added."""
    feed, run = read_feed_tables(spark, folder), current_run(spark, root)
    new = sorted(set(listed_files(feed, "late")) - set(read_marker(spark, run)["loaded_files"]))
    if not new:
        return read_tables(spark, run)["f_sales"].limit(0)
    files = feed.files.join(spark.createDataFrame([(x,) for x in new], "file_name string"), "file_name", "left_semi")
    return load_late_records(spark, run, lambda start: stage_records(feed.late, files, "late", start=start), new, root)[1]


def table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of several tables as (table_name, id, values), with the other columns as text."""
    return reduce(DataFrame.unionByName, [
        df.select(
            F.lit(name).alias("table_name"), F.col(M.TABLE_COLUMNS[name][0]).cast("bigint").alias("id"),
            F.array(*[F.col(c).cast("string") for c in M.TABLE_COLUMNS[name][1:]]).alias("values"),
        )
        for name, df in tables.items()
    ])


def load_late_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows that the late delivery adds to the published warehouse."""
    root = scratch_path(spark, "warehouse")
    publish_main(spark, folder, root)
    return publish_late(spark, folder, root)


def load_late_batch_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension rows that the late delivery adds to the published warehouse."""
    root = scratch_path(spark, "warehouse")
    publish_main(spark, folder, root)
    before = current_run(spark, root)
    publish_late(spark, folder, root)
    return table_rows(added_members(spark, before, current_run(spark, root)))


def publish_late_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the warehouse version that holds the main and the late delivery."""
    root = scratch_path(spark, "warehouse")
    publish_main(spark, folder, root)
    publish_late(spark, folder, root)
    return table_rows(read_tables(spark, current_run(spark, root)))


def stream_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """The facts that both deliveries give when they arrive as streams."""
    output = scratch_path(spark, "sales-stream")
    streams = []
    for name in ("feed_rows", "feed_late"):
        # The pattern lets a table be one file or a folder of them.
        path = f"{folder}/{name}.parquet*"
        streams.append(spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", 64).parquet(path))
    start_sales_stream(streams, output).awaitTermination()
    return read_table(spark, output, "facts")
