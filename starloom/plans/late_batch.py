"""Incremental load of a late delivery into a built warehouse.

Late records get row ids after the main delivery's last one, in (load_seq,
line_no) order. Records that would abort a load are set aside with reasons.
From the accepted records every dimension adds only the members it lacks,
with ids continuing after its current maximum in natural-key order; existing
rows keep their ids and attributes. The accepted records that resolve all six
keys become new fact rows, numbered after the current last fact.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.sequence import with_group_sequence_id, with_sequence_id
from starloom.plans import dimensions as D
from starloom.plans import facts
from starloom.plans import sales_model as M
from starloom.plans.quality import quarantine
from starloom.plans.warehouse import complete_run, new_run_folder, read_marker, read_tables, stage_to_table, table_path, verify_tables
from starloom.runtime import file_uris, materialize
from starloom.sources.csv_feed import stage_csv
from starloom.sources.tables import with_sale_month, write_fact


@dataclass
class LateLoad:
    """Result of an incremental load: updated tables, the new fact rows and the rejects."""

    tables: dict[str, DataFrame]
    appended: DataFrame
    rejected: DataFrame


def _lookup_rows(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        tables[spec.table].select(F.lit(spec.table).alias("lookup"), F.col(spec.id_col).alias("id"),
                                  F.col(spec.name_col).alias("name"))
        for spec in M.LOOKUPS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extend_lookups(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    """All lookups (lookup, id, name) plus new names, ids after each lookup's maximum in name order."""
    fresh = D.lookup_values(accepted).join(existing.select("lookup", "name"), ["lookup", "name"], "left_anti")
    ranked = with_group_sequence_id(fresh, ["lookup"], ["name"], "_rank")
    tops = existing.groupBy("lookup").agg(F.max("id").alias("_top"))
    added = ranked.join(tops, "lookup", "left").select(
        "lookup", (F.coalesce("_top", F.lit(0)) + F.col("_rank")).cast("bigint").alias("id"), "name"
    )
    # Stored once: all lookup tables, the product and customer lookups and the cities read it.
    return materialize(existing.unionByName(added))


def current_max_ids(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The largest generated id of every table with one, gathered in one job."""
    parts = [
        tables[name].agg(F.max(M.TABLE_COLUMNS[name][0]).cast("bigint").alias("top")).select(
            F.lit(name).alias("table_name"), "top"
        )
        for name in M.TABLE_ORDER if name != "d_date"
    ]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["table_name"]: int(r["top"] or 0) for r in rows}


def _append_new(existing: DataFrame, fresh: DataFrame, id_col: str, order: list[str], columns, top: int) -> DataFrame:
    numbered = with_sequence_id(fresh, order, id_col, start=top + 1)
    return existing.unionByName(numbered.select(*columns))


def extend_cities(existing: DataFrame, accepted: DataFrame, countries: DataFrame, top: int) -> DataFrame:
    tuples = D.city_tuples(accepted, countries).join(
        existing.select("city_name", "state_province", "country_id"),
        ["city_name", "state_province", "country_id"], "left_anti",
    )
    return _append_new(existing, tuples, "city_id", ["batch", "city_name", "state_province", "country_id"],
                       M.TABLE_COLUMNS["d_cities"], top)


def _new_entity_rows(existing: DataFrame, accepted: DataFrame, spec: M.EntitySpec, extra=None) -> DataFrame:
    firsts = D.first_entity_rows(accepted, spec, extra)
    return firsts.join(existing.select(spec.key_col), spec.key_col, "left_anti")


def extend_warehouse(tables: dict[str, DataFrame], late_staged: DataFrame) -> LateLoad:
    """Apply a staged late delivery to the warehouse ``tables`` (not modified)."""
    accepted, rejected = quarantine(late_staged)
    # Stored before anything is derived from them: Spark may evaluate a pushed-down
    # predicate (such as a not-null check on a parsed date) ahead of the quarantine
    # filter, and a strict parse of a rejected value would then fail the job.
    accepted = materialize(accepted)
    out = dict(tables)
    tops = current_max_ids(tables)

    lookups = extend_lookups(_lookup_rows(tables), accepted)
    for spec in M.LOOKUPS:
        out[spec.table] = D.lookup_table(lookups, spec)
    countries = out["d_countries"]

    cust, sell, prod = M.customer_spec(), M.seller_spec(), M.product_spec()

    def customers() -> DataFrame:
        fresh = D.attach_customer_lookups(
            _new_entity_rows(tables["d_customers"], accepted, cust, D.customer_extra()),
            out["d_pet_types"], out["d_pet_breeds"],
        )
        return _append_new(tables["d_customers"], fresh, cust.id_col, [cust.key_col],
                           M.TABLE_COLUMNS["d_customers"], tops["d_customers"])

    def sellers() -> DataFrame:
        return _append_new(tables["d_sellers"], _new_entity_rows(tables["d_sellers"], accepted, sell),
                           sell.id_col, [sell.key_col], M.TABLE_COLUMNS["d_sellers"], tops["d_sellers"])

    def products() -> DataFrame:
        fresh = D.attach_product_lookups(_new_entity_rows(tables["d_products"], accepted, prod, D.product_extra()), lookups)
        return _append_new(tables["d_products"], fresh, prod.id_col, [prod.key_col],
                           M.TABLE_COLUMNS["d_products"], tops["d_products"])

    def suppliers() -> DataFrame:
        firsts = D.first_supplier_rows(accepted).join(
            tables["d_suppliers"].select("supplier_key"), "supplier_key", "left_anti"
        )
        return _append_new(tables["d_suppliers"], firsts, "supplier_id", ["supplier_key"],
                           M.TABLE_COLUMNS["d_suppliers"], tops["d_suppliers"])

    def cities() -> DataFrame:
        return extend_cities(tables["d_cities"], accepted, countries, tops["d_cities"])

    def numbered() -> DataFrame:
        return facts.number_sales(facts.sale_rows(accepted), start=tops["f_sales"] + 1)

    # These steps each run their own numbering job and do not depend on each other.
    steps = {"d_cities": cities, "d_customers": customers, "d_sellers": sellers, "d_products": products,
             "d_suppliers": suppliers, "numbered": numbered}
    with ThreadPoolExecutor(max_workers=4) as pool:
        done = {name: pool.submit(fn) for name, fn in steps.items()}
        built = {name: future.result() for name, future in done.items()}
    for name in ("d_cities", "d_customers", "d_sellers", "d_products", "d_suppliers"):
        out[name] = built[name]

    store_firsts = D.first_store_rows(accepted).join(
        tables["d_stores"].select("store_key"), "store_key", "left_anti"
    )
    new_stores = D.attach_store_city(store_firsts, countries, out["d_cities"])
    out["d_stores"] = _append_new(tables["d_stores"], new_stores, "store_id", ["store_key"],
                                  M.TABLE_COLUMNS["d_stores"], tops["d_stores"])

    new_dates = D.build_dates(accepted).join(tables["d_date"].select("date_id"), "date_id", "left_anti")
    out["d_date"] = tables["d_date"].unionByName(new_dates.select(*M.TABLE_COLUMNS["d_date"]))

    resolved = facts.resolve_keys(
        built["numbered"], out["d_date"], out["d_customers"], out["d_sellers"],
        out["d_products"], out["d_stores"], out["d_suppliers"],
    )
    appended = facts.build_fact(resolved)
    out["f_sales"] = tables["f_sales"].unionByName(appended)
    return LateLoad(out, appended, rejected.select("row_id", "source_file", "line_no", "reasons"))


def load_late_records(
    spark: SparkSession,
    run_folder: str,
    stage: Callable[[int], DataFrame],
    loaded_files: Sequence[str],
    output_root: str,
) -> tuple[str, DataFrame]:
    """Publish a warehouse with late records added; returns (new run folder, appended facts).

    ``stage`` returns the staged records, numbered from the row id it is given, and
    ``loaded_files`` names what they came from. The new run folder holds the updated
    dimensions, the quarantined records with their reasons, and only the new fact rows;
    its marker lists the earlier fact parts too. It is completed last, after every table
    is written and checked, so dimensions and facts are published together or not at all.
    """
    marker, tables = read_marker(spark, run_folder), read_tables(spark, run_folder)
    new_folder = new_run_folder(output_root)
    late = stage_to_table(stage(int(marker["next_row_id"])), new_folder)
    load = extend_warehouse(tables, late)
    load.rejected.write.mode("errorifexists").parquet(posixpath.join(new_folder, "quarantine"))

    def write_dim(name: str) -> None:
        load.tables[name].write.mode("errorifexists").parquet(table_path(new_folder, name))

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write_dim, [name for name in M.TABLE_ORDER if name != "f_sales"]))
    written = {name: spark.read.parquet(table_path(new_folder, name)) for name in M.TABLE_ORDER if name != "f_sales"}
    increment = posixpath.join(new_folder, "tables", "f_sales_increment")
    write_fact(load.appended, increment, written["d_products"].count())
    # The earlier fact parts were verified when published and every dimension only gained
    # rows, so only the increment is checked: its keys, its references, and that its ids
    # continue right after the previous last fact.
    written["f_sales"] = spark.read.schema(with_sale_month(load.appended).schema).parquet(increment)
    previous_facts = int(marker["tables"]["f_sales"])
    counts = verify_tables({n: df.select(*M.TABLE_COLUMNS[n]) for n, df in written.items()},
                           id_offsets={"f_sales": previous_facts})
    counts["f_sales"] += previous_facts
    last_row = late.agg(F.max("row_id")).first()[0]
    complete_run(spark, new_folder, {
        "tables": counts,
        "next_row_id": int(last_row) + 1 if last_row is not None else int(marker["next_row_id"]),
        "loaded_files": sorted({*marker["loaded_files"], *loaded_files}),
        "fact_parts": [*marker["fact_parts"], *([increment] if counts["f_sales"] > previous_facts else [])],
    })
    return new_folder, written["f_sales"].select(*M.TABLE_COLUMNS["f_sales"])


def load_late_files(
    spark: SparkSession,
    run_folder: str,
    paths: Sequence[str],
    load_seq: Sequence[int],
    output_root: str,
) -> tuple[str, DataFrame]:
    """Apply late CSV exports to a published warehouse; returns (new run folder, appended facts).

    Files the warehouse already holds are skipped, so loading the same files
    again changes nothing.
    """
    done = set(read_marker(spark, run_folder)["loaded_files"])
    todo = [x for x in zip(paths, load_seq, file_uris(spark, paths)) if x[2] not in done]
    if not todo:
        return run_folder, read_tables(spark, run_folder)["f_sales"].limit(0)
    names, numbers, uris = zip(*todo)
    return load_late_records(spark, run_folder, lambda start: stage_csv(spark, names, numbers, start=start), uris, output_root)


def added_members(spark: SparkSession, before: str, after: str) -> dict[str, DataFrame]:
    """The dimension rows of run folder ``after`` that its predecessor ``before`` lacks."""
    old, new = read_tables(spark, before), read_tables(spark, after)
    return {
        name: new[name].join(old[name].select(M.TABLE_COLUMNS[name][0]), M.TABLE_COLUMNS[name][0], "left_anti")
        for name in M.TABLE_ORDER if name != "f_sales"
    }
