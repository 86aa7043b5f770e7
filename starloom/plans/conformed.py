"""Lookup members that differ only in spelling, mapped to one member each."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import clean
from starloom.plans import sales_model as M

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"[{WHITE_SPACE}]+")


def meaning(name: str) -> str:
    """What a name has in common with its other spellings: no case, composed letters, single blanks."""
    return _RUN.sub(" ", unicodedata.normalize("NFC", name.lower())).strip(" ")


def conform_lookups(staged: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each lookup row with its uses and the member it conforms to: table_name, id, name, uses, conformed_id, conformed_name.

    Of members that mean the same, the default member ('Unknown', id 1) stands for all,
    else the one that most staged cells use, ties to the smallest id. Spark has no
    function for composed letters, so Python brings the names into one form; these are
    the distinct names alone, never the staged rows.
    """
    cells = F.array(*(F.struct(F.lit(x.table).alias("lookup"), clean(c).alias("name")) for x in M.LOOKUPS for c in x.sources))
    uses = staged.select(F.inline(cells)).where("name is not null").groupBy("lookup", "name").agg(F.count("*").alias("uses"))

    @F.pandas_udf("string")
    def meanings(names: pd.Series) -> pd.Series:
        return names.map(meaning)

    rows = lookups.join(uses, ["lookup", "name"], "left").select(
        "lookup", "id", "name", F.coalesce("uses", F.lit(0)).alias("uses"), meanings("name").alias("meaning"))
    default = (F.col("id") == 1) & (F.col("name") == M.UNKNOWN)
    best = rows.groupBy("lookup", "meaning").agg(F.min(F.struct(~default, -F.col("uses"), "id", "name")).alias("best"))
    return rows.join(best, ["lookup", "meaning"]).select(
        F.col("lookup").alias("table_name"), "id", "name", "uses", F.col("best.id").alias("conformed_id"), F.col("best.name").alias("conformed_name"))
