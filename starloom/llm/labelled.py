"""Labelled rows to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _known(labels: DataFrame, key: str, label: str) -> DataFrame:
    return labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_labelled")).agg(F.min(label).alias("good"))


def labelled_documents(docs: DataFrame, key: str, labels: DataFrame, label: str) -> DataFrame:
    """All labelled documents, with ``label`` 0 or 1 as ``good``."""
    known = _known(labels, key, label)
    return docs.join(known, docs[key] == known["_labelled"]).drop("_labelled")


def labelled_sample(docs: DataFrame, key: str, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled documents at most, chosen by a hash of the key, with ``label`` 0 or 1 as ``good``."""
    known = _known(labels, key, label)
    share = rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(F.lit("fit"), "_labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(known, docs[key] == known["_labelled"]).drop("_labelled")


def lenient_threshold(scores: np.ndarray, good: np.ndarray, most_lost: float) -> float:
    """The highest score below which at most a share ``most_lost`` of the good rows falls."""
    own = np.sort(scores[good])
    return float(own[int(most_lost * len(own))]) if len(own) else -np.inf
