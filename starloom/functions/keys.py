"""Attribute-hash keys for dimensions that have no business key of their own.

A key is the MD5 (32 lowercase hex digits) of the trimmed attributes joined
with the record separator U+001E. Each part has a NULL policy: ``"skip"``
drops a NULL part together with its separator, ``"empty"`` writes it as ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import _col

RECORD_SEPARATOR = "\u001e"


def key_text(parts: Sequence[tuple[Column | str, str]]) -> Column:
    """Join trimmed parts with U+001E, applying each part's NULL policy."""
    cols = []
    for c, policy in parts:
        t = F.trim(_col(c))
        if policy == "empty":
            t = F.coalesce(t, F.lit(""))
        elif policy != "skip":
            raise ValueError(f"unknown null policy {policy!r}")
        cols.append(t)
    return F.concat_ws(RECORD_SEPARATOR, *cols)


def hash_key(parts: Sequence[tuple[Column | str, str]]) -> Column:
    """MD5 hex digest of :func:`key_text`."""
    return F.md5(key_text(parts))
