"""Month/day/year dates and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import _col, clean

# One- or two-digit month and day, four-digit year, slash separated.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def is_date_text(c: Column | str) -> Column:
    """For present values: True when the trimmed text is a real month/day/year date."""
    t = clean(c)
    return t.rlike(DATE_PATTERN) & F.try_to_date(t, DATE_FORMAT).isNotNull()


def parse_if_present(c: Column | str) -> Column:
    """Parse a month/day/year date when present; blank gives NULL, bad text fails."""
    t = clean(c)
    parsed = F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, DATE_FORMAT))
    bad = F.raise_error(F.concat(F.lit("value is not a valid month/day/year date: '"), _col(c), F.lit("'")))
    # The parse appears once: NULL for blank text, a failure for text that does not parse.
    return F.coalesce(parsed, F.when(t.isNotNull(), bad.cast(T.DateType())))


def parse_date(c: Column | str) -> Column:
    """Parse a month/day/year date; callers keep only rows where the text is present."""
    return parse_if_present(c)


def date_key(d: Column | str) -> Column:
    """The integer key yyyymmdd of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def date_parts(d: Column | str) -> list[Column]:
    """Year, quarter, month and day of month of a date, as ints."""
    d = _col(d)
    return [
        F.year(d).cast(T.IntegerType()).alias("year"),
        F.quarter(d).cast(T.IntegerType()).alias("quarter"),
        F.month(d).cast(T.IntegerType()).alias("month"),
        F.dayofmonth(d).cast(T.IntegerType()).alias("day_of_month"),
    ]
