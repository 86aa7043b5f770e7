"""Tables that readers find by name in Spark's catalog.

A declared table has types, required columns and defaults. Its rows lie in a folder of
their own. A rebuild writes a new folder and then points the table at it in one step,
so readers see all of the old rows or all of the new ones, and no file is deleted.

Spark applies a default whenever an insert leaves the column out. It keeps no NOT NULL
on Parquet tables, though, so required columns are marked in their comments, and
:func:`add_rows` and :func:`replace_rows` refuse a NULL there: the write fails and the
table stays as it was.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.tables import coerce_to

REQUIRED = "required"


@dataclass(frozen=True)
class Declaration:
    """A table's name with its schema, columns (as DDL), required columns and defaults (as SQL literals)."""

    name: str
    columns: str
    required: Sequence[str] = ()
    defaults: dict[str, str] = field(default_factory=dict)


def declare(spark: SparkSession, table: Declaration, root: str) -> None:
    """Create the table, empty, with its rows below ``root``; it may exist already if its columns are the same."""
    schema_name, name = table.name.split(".")
    fields = T.StructType.fromDDL(table.columns).fields
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema_name} LOCATION '{posixpath.join(root, schema_name)}'")
    if spark.catalog.tableExists(table.name):
        wanted = [(x.name, x.dataType.simpleString(), x.name in table.required, table.defaults.get(x.name)) for x in fields]
        if wanted != (found := declared_columns(spark, table.name)):
            raise ValueError(f"{table.name} is declared otherwise: {found}")
        return
    columns = [
        f"`{x.name}` {x.dataType.simpleString()}"
        + (f" DEFAULT {table.defaults[x.name]}" if x.name in table.defaults else "")
        + (f" COMMENT '{REQUIRED}'" if x.name in table.required else "")
        for x in fields
    ]
    spark.sql(f"CREATE TABLE {table.name} ({', '.join(columns)}) USING parquet LOCATION '{_fresh(root, name)}'")


def _fresh(root: str, name: str) -> str:
    return posixpath.join(root, "rows", f"{name}-{uuid.uuid4().hex}")


def declared_columns(spark: SparkSession, name: str) -> list[tuple[str, str, bool, str | None]]:
    """Name, type, whether required, and default of each column, as the catalog holds them."""
    defaults = {x.name: x.metadata.get("CURRENT_DEFAULT") for x in spark.table(name).schema}
    return [(x.name, x.dataType, x.description == REQUIRED, defaults[x.name]) for x in spark.catalog.listColumns(name)]


def _checked(df: DataFrame, name: str) -> DataFrame:
    """The columns of ``df`` as the table declares them, failing at the first NULL in a required one."""
    spark = df.sparkSession
    columns = declared_columns(spark, name)
    absent = [c for c, _, required, default in columns if required and default is None and c not in df.columns]
    unknown = set(df.columns) - {c for c, *_ in columns}
    if absent or unknown:
        raise ValueError(f"{name}: required columns left out: {absent}; columns it lacks: {sorted(unknown)}")
    given = [x for x in spark.table(name).schema if x.name in df.columns]

    def value(c: str, required: bool) -> Column:
        return F.coalesce(c, F.raise_error(F.lit(f"{name}.{c} is required"))).alias(c) if required else F.col(c)

    required = {c: x for c, _, x, _ in columns}
    return coerce_to(df, T.StructType(given)).select(*(value(x.name, required[x.name]) for x in given))


def add_rows(df: DataFrame, name: str) -> None:
    """Append rows by column name; columns left out get their default, or NULL if they are not required."""
    rows = _checked(df, name)
    names = ", ".join(f"`{c}`" for c in rows.columns)
    df.sparkSession.sql(f"INSERT INTO {name} ({names}) SELECT {names} FROM {{rows}}", rows=rows)


def replace_rows(tables: dict[str, DataFrame], root: str, parallelism: int = 4) -> None:
    """Write all rows of some tables anew below ``root``, then point the tables at them in the order given.

    If any write fails, every table keeps its rows.
    """

    def write(name: str) -> str:
        rows, target = _checked(tables[name], name), _fresh(root, name.split(".")[1])
        if missing := {c for c, *_ in declared_columns(rows.sparkSession, name)} - set(rows.columns):
            raise ValueError(f"{name}: columns left out: {sorted(missing)}")
        rows.write.mode("errorifexists").parquet(target)
        return target

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        targets = list(pool.map(write, tables))
    for (name, df), target in zip(tables.items(), targets):
        df.sparkSession.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")


def describe_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per column: how it is declared, and in how many rows it is filled."""
    found = []
    for name in names:
        columns = declared_columns(spark, name)
        counts = spark.table(name).agg(*(F.count(f"`{c}`").alias(c) for c, *_ in columns))
        about = [
            F.struct(
                F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.lit(required).alias("required"),
                F.lit(default.strip("'") if default else default).cast("string").alias("default_value"), F.col(f"`{c}`").alias("filled"),
            )
            for i, (c, kind, required, default) in enumerate(columns, 1)
        ]
        schema_name, table_name = name.split(".")
        found.append(counts.select(F.lit(schema_name).alias("schema_name"), F.lit(table_name).alias("table_name"), F.inline(F.array(*about))))
    return reduce(DataFrame.unionByName, found)
