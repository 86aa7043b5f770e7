"""Sales facts and their dimensions, kept up to date from a stream of sale records.

Each micro-batch writes its rejected records with reasons, the dimension members that
no earlier batch had, and its facts, each into a fresh attempt folder. One line in a
commit log then makes them all visible together. After a restart, Spark replays the
batch that it was at: if it was committed it is skipped, else a new attempt is written
and the old one is never read. So every record is loaded once, and no fact is visible
without its members.

Facts carry the sources' own keys instead of generated ids. Those need no numbering, so
a record gives the same fact in whatever order and portions records arrive.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import parse_date
from starloom.functions.numbers import to_decimal, to_int
from starloom.functions.text import is_blank
from starloom.plans import sales_model as M
from starloom.plans.quality import KEY_COLUMNS, rejection_reasons
from starloom.runtime import path_exists

RECORD = ("source_file", "line_no")
COMMITS = "batch_id bigint, attempt string"
FACTS = (
    "source_file string, line_no bigint, sale_date date, source_customer_id int, source_seller_id int, source_product_id int, "
    "store_key string, supplier_key string, quantity int, total_price decimal(14,2), unit_price decimal(14,2)"
)


def _facts(accepted: DataFrame, others: dict[str, Column] | None = None) -> DataFrame:
    """One fact for each record with a sale date and all three business keys, and ``others`` of its record."""
    complete = accepted.where(~is_blank("sale_date"))
    for key in KEY_COLUMNS:
        complete = complete.where(~is_blank(key))
    return complete.select(
        *RECORD, parse_date("sale_date").alias("sale_date"),
        *(to_int(f"sale_{x}_id").alias(f"source_{x}_id") for x in ("customer", "seller", "product")),
        M.store_key().alias("store_key"), M.supplier_key().alias("supplier_key"), to_int("sale_quantity").alias("quantity"),
        to_decimal("sale_total_price", 14, 2).alias("total_price"), to_decimal("product_price", 14, 2).alias("unit_price"),
        *(c.alias(name) for name, c in (others or {}).items()),
    )


def _members() -> dict[str, tuple[str, dict]]:
    """Each dimension's key among the facts' columns, and its attributes by the record that a member comes from."""
    store = M.store_attrs()
    store = {name.removeprefix("_"): c for name, c in store.items()}
    specs = {"customers": M.customer_spec(), "sellers": M.seller_spec(), "products": M.product_spec()}
    return {name: (spec.key_col, spec.attributes) for name, spec in specs.items()} | {
        "stores": ("store_key", store), "suppliers": ("supplier_key", M.supplier_attrs()), "dates": ("sale_date", {})}


def read_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """What committed batches wrote to one of the tables facts, rejected, customers, sellers, products, stores, suppliers and dates."""
    commits = spark.read.schema(COMMITS).parquet(posixpath.join(output, "_commits"))
    rows = spark.read.parquet(posixpath.join(output, name))
    return rows.join(F.broadcast(commits), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def _unseen(records: DataFrame, loaded: Sequence[DataFrame]) -> DataFrame:
    """One record for each file and line that ``loaded`` lacks.

    Repeats are rare, so they are looked for by file and line alone; whole records
    are only shuffled when there are some.
    """
    keys = records.select(*RECORD)
    for table in loaded:
        keys = keys.unionByName(table.select(*RECORD))
    if (keys.groupBy(*RECORD).count().agg(F.max("count")).first()[0] or 0) <= 1:
        return records
    fresh = records.dropDuplicates(list(RECORD))
    for table in loaded:
        fresh = fresh.join(table.select(*RECORD), list(RECORD), "left_anti")
    return fresh


def load_batch(records: DataFrame, batch_id: int, output: str) -> None:
    """Load one batch of records, unless it was committed before.

    A record that was loaded before, by file and line, is passed over.
    """
    spark, attempt = records.sparkSession, uuid.uuid4().hex
    commits = posixpath.join(output, "_commits")
    started = path_exists(spark, commits)
    if started and not spark.read.schema(COMMITS).parquet(commits).where(F.col("batch_id") == batch_id).isEmpty():
        return

    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("errorifexists").parquet(posixpath.join(output, name, f"batch_id={batch_id}", f"attempt={attempt}"))

    fresh = _unseen(records, [read_table(spark, output, name) for name in ("facts", "rejected")] if started else [])
    # Kept with the reasons, so that each record is checked once for all tables.
    checked = rejection_reasons(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = checked.where(F.size("reasons") == 0)
        write(checked.where(F.size("reasons") > 0).select(*RECORD, "reasons"), "rejected")
        facts = _facts(accepted)
        for name, (key, attributes) in _members().items():
            # A member's attributes are those of its first record.
            first = F.min(F.struct(*RECORD, *(F.col(f"_{x}") for x in attributes))).alias("first")
            members = _facts(accepted, {f"_{x}": c for x, c in attributes.items()}).groupBy(key).agg(first)
            if started:
                members = members.join(read_table(spark, output, name).select(key), key, "left_anti")
            write(members.select(key, *(F.col(f"first._{x}").alias(x) for x in attributes)), name)
        write(facts, "facts")
    finally:
        checked.unpersist()
    spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(commits)


def start_sales_stream(records: Sequence[DataFrame], output: str, available_now: bool = True) -> StreamingQuery:
    """Load streams of sale records (source_file, line_no and the 50 text columns) into the tables below ``output``.

    ``available_now`` loads what is there and stops; otherwise the query keeps running.
    """
    stream = records[0]
    for other in records[1:]:
        stream = stream.unionByName(other)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: load_batch(batch, batch_id, output))
    writer = writer.option("checkpointLocation", posixpath.join(output, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
