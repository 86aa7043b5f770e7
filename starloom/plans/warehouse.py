"""Building, checking and publishing the sales warehouse.

:class:`SalesTables` derives all seventeen tables from staged rows, each
built once and reused by the tables that depend on it (lookups, then cities,
customers and products, then stores, then the fact).

:func:`build_warehouse` is the full load from CSV exports: stage the files in
load order, write the staging table, reject the load if any record has a
value that does not parse or lacks a required measure, build every table into
a new run folder, check keys, required columns and foreign keys on what was
written, and only then write the completion marker. Readers only accept run
folders that carry the marker, so a failed load publishes nothing and a rerun
on the same files produces identical tables in a new folder.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import (
    check_foreign_keys,
    check_unique,
    column_stats,
    missing_values,
    uncastable_values,
)
from starloom.plans import dimensions as D
from starloom.plans import facts
from starloom.plans import sales_model as M
from starloom.runtime import file_names, file_uris, path_exists, read_text_file, write_text_file
from starloom.sources.csv_feed import stage_csv
from starloom.sources.tables import write_fact

MARKER = "_PUBLISHED.json"
VERSIONS = "_versions"


class LoadRejected(RuntimeError):
    """The load found violations and published nothing."""


class SalesTables:
    """The seventeen warehouse tables derived from staged rows (row_id + 50 text columns)."""

    def __init__(self, staged: DataFrame):
        self.staged = staged

    @cached_property
    def lookups(self) -> DataFrame:
        return D.build_lookups(self.staged)

    def lookup(self, spec: M.LookupSpec) -> DataFrame:
        return D.lookup_table(self.lookups, spec)

    @cached_property
    def cities(self) -> DataFrame:
        return D.build_cities(self.staged, self.lookup(M.COUNTRIES))

    @cached_property
    def customers(self) -> DataFrame:
        return D.build_customers(self.staged, self.lookup(M.PET_TYPES), self.lookup(M.PET_BREEDS))

    @cached_property
    def sellers(self) -> DataFrame:
        return D.build_sellers(self.staged)

    @cached_property
    def products(self) -> DataFrame:
        return D.build_products(self.staged, self.lookups)

    @cached_property
    def stores(self) -> DataFrame:
        return D.build_stores(self.staged, self.lookup(M.COUNTRIES), self.cities)

    @cached_property
    def suppliers(self) -> DataFrame:
        return D.build_suppliers(self.staged)

    @cached_property
    def dates(self) -> DataFrame:
        return D.build_dates(self.staged)

    @cached_property
    def resolved(self) -> DataFrame:
        """Numbered sale rows with all six dimension ids."""
        return facts.resolve_keys(
            self.numbered_sales, self.dates, self.customers, self.sellers,
            self.products, self.stores, self.suppliers,
        )

    @cached_property
    def fact(self) -> DataFrame:
        return facts.build_fact(self.resolved)

    def prepare(self, parallelism: int = 4) -> SalesTables:
        """Build the tables that need their own jobs, independent ones concurrently.

        Lookups come first (everything reads them), then cities and every
        entity dimension and the numbered sale rows, which do not depend on
        each other, as concurrent Spark jobs.
        """
        self.lookups
        steps = ["cities", "customers", "sellers", "products", "suppliers", "numbered_sales"]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda name: getattr(self, name), steps))
        self.stores
        return self

    @cached_property
    def numbered_sales(self) -> DataFrame:
        """Sale rows with their fact ids, before the star join."""
        return facts.number_sales(facts.sale_rows(self.staged))

    def table(self, name: str) -> DataFrame:
        for spec in M.LOOKUPS:
            if spec.table == name:
                return self.lookup(spec)
        attr = {
            "d_cities": "cities", "d_customers": "customers", "d_sellers": "sellers",
            "d_products": "products", "d_stores": "stores", "d_suppliers": "suppliers",
            "d_date": "dates", "f_sales": "fact",
        }[name]
        return getattr(self, attr)

    def all_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in M.TABLE_ORDER}


# ------------------------------------------------------------------ checks
def feed_problems(records: DataFrame, table_name: str, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Record-level problems that would abort a load: missing measures and unparsable values.

    Columns: table_name, source_file, line_no, column_name, problem, value.
    """
    missing = missing_values(records, keep, M.FACT_REQUIRED_FEED_COLUMNS).select(
        *keep, "column_name", F.lit("missing").alias("problem"), F.lit(None).cast("string").alias("value")
    )
    bad = uncastable_values(records, keep, M.TYPED_FEED_COLUMNS).select(
        *keep, "column_name", F.lit("uncastable").alias("problem"), "value"
    )
    return missing.unionByName(bad).select(F.lit(table_name).alias("table_name"), "*")


# Tables whose generated ids run 1..N (the calendar is keyed by its date).
DENSE_ID_TABLES = tuple(name for name in M.TABLE_ORDER if name != "d_date")


def verify_tables(tables: dict[str, DataFrame], id_offsets: dict[str, int] | None = None) -> dict[str, int]:
    """Fail when a built table breaks a key, NOT NULL or foreign-key constraint; return row counts.

    Three stacked checks cover all seventeen tables: duplicate keys, column
    statistics (rows, NULLs of required columns, smallest and largest
    generated id, which must run offset+1..offset+rows) and orphan foreign
    keys. ``id_offsets`` marks tables passed as an increment whose ids
    continue after an already verified part (offset 0 otherwise).
    """
    ids = {name: M.TABLE_COLUMNS[name][0] for name in DENSE_ID_TABLES}
    offsets = id_offsets or {}
    # The three checks are independent jobs; they run concurrently.
    with ThreadPoolExecutor(max_workers=3) as pool:
        stats_job = pool.submit(lambda: column_stats(tables, M.REQUIRED_COLUMNS, ids).collect())
        dups_job = pool.submit(lambda: check_unique(tables, M.UNIQUE_KEYS).limit(20).collect())
        orphans_job = pool.submit(lambda: check_foreign_keys(tables, M.FOREIGN_KEYS).limit(20).collect())
        stats, dups, orphans = stats_job.result(), dups_job.result(), orphans_job.result()
    problems, counts = [], {}
    for r in stats:
        name = r["table_name"]
        counts[name] = int(r["rows"])
        if r["nulls"]:
            problems.append(f"{name}: {r['column_name']} has {r['nulls']} NULLs")
        low = offsets.get(name, 0)
        if name in ids and r["rows"] and (r["min_id"] != low + 1 or r["max_id"] != low + r["rows"]):
            problems.append(f"{name}: ids do not run {low + 1}..{low + r['rows']}")
    problems += [f"{r['table_name']}: duplicate ({r['key_columns']}) = {r['key_value']} x{r['rows']}" for r in dups]
    problems += [f"{r['child_table']}.{r['fk_column']} = {r['fk_value']} has no parent ({r['rows']} rows)"
                 for r in orphans]
    if problems:
        raise LoadRejected("the built model violates its constraints: " + "; ".join(sorted(set(problems))))
    return {name: counts.get(name, 0) for name in M.TABLE_ORDER}


def _raise_if_any(problems: DataFrame, what: str, sample: int = 20) -> None:
    found = problems.limit(sample).collect()
    if found:
        lines = "\n".join(str(r.asDict()) for r in found)
        raise LoadRejected(f"{what}; first {len(found)} shown:\n{lines}")


# -------------------------------------------------------------- publishing
def new_run_folder(output_root: str) -> str:
    """A fresh folder name for one load under ``output_root``."""
    return posixpath.join(output_root.rstrip("/"), f"run-{uuid.uuid4().hex}")


def table_path(run_folder: str, name: str) -> str:
    return posixpath.join(run_folder, "tables", name)


def write_tables(tables: dict[str, DataFrame], run_folder: str, parallelism: int = 4) -> None:
    """Write every table into a new run folder; the fact gets its filtered-read layout.

    The dimensions are written by concurrent jobs, the fact after them.
    """
    dims = [name for name in M.TABLE_ORDER if name != "f_sales"]

    def write_dim(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(table_path(run_folder, name))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(write_dim, dims))
    products = tables["f_sales"].sparkSession.read.parquet(table_path(run_folder, "d_products")).count()
    write_fact(tables["f_sales"], table_path(run_folder, "f_sales"), products)


def complete_run(spark: SparkSession, run_folder: str, marker: dict) -> None:
    """Mark a checked run folder as published and make it the current version of its root folder.

    Versions are numbered files that can be created only once, so when two loads
    finish together, one of them fails instead of hiding the other.
    """
    write_text_file(spark, posixpath.join(run_folder, MARKER), json.dumps(marker, indent=1))
    root, name = posixpath.split(run_folder)
    versions = posixpath.join(root, VERSIONS)
    number = max(map(int, file_names(spark, versions)), default=0) + 1
    write_text_file(spark, posixpath.join(versions, str(number)), name, overwrite=False)


def current_run(spark: SparkSession, output_root: str) -> str:
    """The run folder published last under ``output_root``."""
    versions = posixpath.join(output_root.rstrip("/"), VERSIONS)
    for number in sorted(map(int, file_names(spark, versions)), reverse=True):
        # A version that is being written is still empty; readers get the one before it.
        if name := read_text_file(spark, posixpath.join(versions, str(number))):
            return posixpath.join(output_root.rstrip("/"), name)
    raise LoadRejected(f"nothing was published in {output_root}")


def read_marker(spark: SparkSession, run_folder: str) -> dict:
    """The completion marker of a published run folder."""
    return json.loads(read_text_file(spark, posixpath.join(run_folder, MARKER)))


def read_tables(spark: SparkSession, run_folder: str, require_marker: bool = True) -> dict[str, DataFrame]:
    """The tables of a run folder; by default only a published one.

    The fact may consist of several parts (one per load); the marker lists them.
    """
    published = path_exists(spark, posixpath.join(run_folder, MARKER))
    if require_marker and not published:
        raise LoadRejected(f"{run_folder} was never published")
    fact_parts = read_marker(spark, run_folder).get("fact_parts") if published else None
    out = {}
    for name in M.TABLE_ORDER:
        if name == "f_sales" and fact_parts:
            df = reduce(DataFrame.unionByName, [spark.read.parquet(p).select(*M.TABLE_COLUMNS[name]) for p in fact_parts])
        else:
            df = spark.read.parquet(table_path(run_folder, name))
        out[name] = df.select(*M.TABLE_COLUMNS[name])
    return out


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every table, in publication order, as one job."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(i).alias("_order"), "row_count"
        )
        for i, name in enumerate(M.TABLE_ORDER)
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).orderBy("_order").drop("_order")


def publish(spark: SparkSession, staged: DataFrame, run_folder: str, loaded_files: Sequence[str] = ()) -> DataFrame:
    """Build, write and check all tables from staged rows, then write the marker.

    Returns (table_name, row_count) of the published tables.
    """
    write_tables(SalesTables(staged).prepare().all_tables(), run_folder)
    written = read_tables(spark, run_folder, require_marker=False)
    counts = verify_tables(written)
    last_row = staged.agg(F.max("row_id")).first()[0] or 0
    marker = {
        "tables": counts,
        "next_row_id": int(last_row) + 1,
        "loaded_files": sorted(set(loaded_files)),
        "fact_parts": [table_path(run_folder, "f_sales")],
    }
    complete_run(spark, run_folder, marker)
    return table_counts(spark, read_tables(spark, run_folder))


def marker_counts(spark: SparkSession, run_folder: str) -> dict[str, int]:
    """Row counts recorded by the completion marker of a published run folder."""
    return read_marker(spark, run_folder)["tables"]


def stage_to_table(staged: DataFrame, run_folder: str) -> DataFrame:
    """Write staged rows to the run's staging table and read them back."""
    path = posixpath.join(run_folder, "staging")
    staged.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return staged.sparkSession.read.parquet(path)


def build_warehouse(
    spark: SparkSession,
    paths: Sequence[str],
    output_root: str,
    load_seq: Sequence[int] | None = None,
) -> tuple[str, DataFrame]:
    """Full load from CSV exports listed in load order. Returns (run folder, table counts).

    Raises :class:`LoadRejected` (publishing nothing) when any record has an
    unparsable value or a missing measure, or when the built tables violate a
    key, NOT NULL or foreign-key constraint.
    """
    run_folder = new_run_folder(output_root)
    staged = stage_to_table(stage_csv(spark, paths, load_seq), run_folder)
    _raise_if_any(feed_problems(staged, "staging"), "the feed has records that would abort the load")
    counts = publish(spark, staged, run_folder, file_uris(spark, paths))
    return run_folder, counts
