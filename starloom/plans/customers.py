"""What customers were like over time, and how often they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date
from starloom.functions.numbers import to_int
from starloom.functions.text import clean, is_blank
from starloom.operators.history import attribute_versions

ATTRIBUTES = ("first_name", "last_name", "age", "email", "country_name", "postal_code", "pet_type", "pet_name", "pet_breed")


def customer_history(staged: DataFrame) -> DataFrame:
    """Versions of each customer's nine attributes, with the days from and to which they held."""
    rows = staged.where(~is_blank("sale_customer_id") & ~is_blank("sale_date")).select(
        to_int("sale_customer_id").alias("source_customer_id"), parse_date("sale_date").alias("day"), "row_id",
        *((to_int("customer_age") if c == "age" else clean(f"customer_{c.removesuffix('_name') if c == 'country_name' else c}")).alias(c) for c in ATTRIBUTES),
    )
    return attribute_versions(rows, "source_customer_id", "day", "row_id", ATTRIBUTES)


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy in that and later months, and for how much.

    The fact is summed by customer and month first; all that follows is at most one row
    for each of these.
    """
    months = fact.groupBy("customer_id", F.floor(F.col("date_id") / 100).cast("int").alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))

    def number(month: str):
        return F.floor(F.col(month) / 100) * 12 + F.col(month) % 100

    cohorts = months.groupBy("cohort_month", (number("month") - number("cohort_month")).cast("int").alias("months_later")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(24,2)").alias("revenue"), F.sum("units").alias("units"))
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return cohorts.select("cohort_month", "months_later", size.alias("cohort_size"), "active_customers", "revenue", "units")
