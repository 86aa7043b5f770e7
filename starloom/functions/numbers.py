"""Strict numeric parsing.

Spark's own string casts are lenient in ways the model must not be: they trim
tabs and accept exponents. These helpers accept exactly an optional sign and
digits (integers), or additionally a point followed by digits (decimals), after
removing outer spaces. Anything else, or a value that does not fit the target
type once rounded half away from zero, either fails the job (``to_*``) or is
reported (``is_*``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import _col, clean

INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _fail(kind: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"value is not a valid {kind}: '"), text, F.lit("'")))


def is_int_text(c: Column | str) -> Column:
    """For present values: True when the trimmed text is a 32-bit integer."""
    t = clean(c)
    return t.rlike(INT_PATTERN) & t.try_cast(T.IntegerType()).isNotNull()


def is_decimal_text(c: Column | str, precision: int, scale: int) -> Column:
    """For present values: True when the trimmed text fits decimal(precision, scale)."""
    t = clean(c)
    return t.rlike(DECIMAL_PATTERN) & t.try_cast(T.DecimalType(precision, scale)).isNotNull()


def _missing(c: Column | str, mode: str, dtype: T.DataType) -> Column:
    """The result for NULL or blank text under a presence ``mode``.

    ``optional``: NULL and blank give NULL. ``strict``: NULL gives NULL, blank
    fails. ``required``: both fail.
    """
    raw = _col(c)
    none = F.lit(None).cast(dtype)
    missing = F.raise_error(F.lit("required value is missing")).cast(dtype)
    if mode == "optional":
        return none
    if mode == "strict":
        return F.when(raw.isNull(), none).otherwise(missing)
    if mode == "required":
        return missing
    raise ValueError(f"unknown presence mode {mode!r}")


def _strict(c: Column | str, parsed: Column, mode: str, dtype: T.DataType, kind: str) -> Column:
    """``parsed`` when it holds a value; otherwise missing text per ``mode`` and bad text fails.

    Written so the parse appears once in the expression tree.
    """
    t = clean(c)
    return F.coalesce(
        parsed, F.when(t.isNull(), _missing(c, mode, dtype)).otherwise(_fail(kind, _col(c)).cast(dtype))
    )


def to_int(c: Column | str, mode: str = "optional") -> Column:
    """Parse integer text; malformed or out-of-range text fails, missing text per ``mode``."""
    t = clean(c)
    dtype = T.IntegerType()
    parsed = F.when(t.rlike(INT_PATTERN), t.try_cast(dtype))
    return _strict(c, parsed, mode, dtype, "32-bit integer")


def to_decimal(c: Column | str, precision: int, scale: int, mode: str = "optional") -> Column:
    """Parse decimal text rounded half away from zero; bad text fails, missing text per ``mode``."""
    t = clean(c)
    dtype = T.DecimalType(precision, scale)
    parsed = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))
    return _strict(c, parsed, mode, dtype, f"decimal({precision},{scale})")
