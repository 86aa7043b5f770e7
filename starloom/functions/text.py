"""Text cleaning.

Only the ASCII space (U+0020) counts as padding. Tabs, no-break spaces, case
and Unicode forms are content, so ``'Acme'``, ``'acme'`` and ``'\\tAcme'`` stay
three different values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020; NULL stays NULL."""
    return F.trim(_col(c))


def clean(c: Column | str) -> Column:
    """Trim outer spaces and turn an empty result into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming outer spaces."""
    return clean(c).isNull()


def or_default(c: Column | str, default: str) -> Column:
    """``clean(c)``, or ``default`` when that is NULL."""
    return F.coalesce(clean(c), F.lit(default))
