"""A quality classifier trained on two views of a document that teach each other.

One view is the text's words and word endings (naive Bayes over hashed features),
the other the page's metadata and layout (logistic regression over source,
language, length, lines, capitals and marks). Starting from labelled documents,
each round lets each view label the unlabelled documents it is surest of, for the
other view to learn from. A few insults hardly move the mean weight of a long text,
so toxic documents are told by their most toxic term instead. Labelled documents held
back from all this calibrate both views, their combination, which scores every
document, and the limit above which a term makes its document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.labelled import labelled_sample, lenient_threshold
from starloom.llm.words import SpanHashes, Words, mix, words_of

_TERMS = 1 << 16
_PLACES = 64  # hashed sources and languages
_TOXIC = -2  # label of toxic examples on their way to the model
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
_MARKS = np.isin(np.arange(256), [x for x in range(33, 127) if not chr(x).isalnum()])


def text_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word endings of each text, text after text, and how many."""
    endings = SpanHashes(words.data).of(np.maximum(words.starts, words.ends - 2), words.ends)
    terms = np.concatenate((words.hashes, mix(endings + np.uint64(1)))) % np.uint64(_TERMS)
    own = np.unique(np.tile(words.texts, 2).astype(np.int64) * _TERMS + terms.astype(np.int64))
    return (own % _TERMS).astype(np.uint16), np.bincount(own // _TERMS, minlength=len(words.counts))


def page_features(words: Words, places: np.ndarray) -> np.ndarray:
    """Layout and metadata of each text; ``places`` are hashes of its source and language."""
    size = np.diff(words.offsets)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask[words.data])))[words.offsets]) / np.maximum(size, 1)

    lines = share(np.arange(256) == 10)
    numbers = np.column_stack([np.log1p(size), np.log(lines + 1e-4), np.log(share(_CAPITALS) + 1e-3), np.log(share(_MARKS) + 1e-3),
                               np.log1p(size / np.maximum(words.counts, 1))])
    spread = np.zeros((len(size), _PLACES))
    for column in places.T:
        spread[np.arange(len(size)), column % _PLACES] = 1
    return np.column_stack([numbers, numbers**2, spread, np.ones(len(size))])


class TextView:
    """Naive Bayes: the mean weight of a text's terms."""

    def fit(self, terms: np.ndarray, sizes: np.ndarray, good: np.ndarray) -> TextView:
        owner = np.repeat(good, sizes)
        rates = [(np.bincount(terms[owner == x], minlength=_TERMS) + 0.5) / ((good == x).sum() + 1) for x in (True, False)]
        self.weights = np.log(rates[0] / rates[1]).astype(np.float32)
        return self

    def score(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(self.weights[terms], dtype=float)))
        ends = np.cumsum(sizes)
        return (total[ends] - total[ends - sizes]) / np.maximum(sizes, 1)


class ToxicTerms:
    """The weight of the most toxic term of a text; terms seen in few toxic texts weigh little."""

    def fit(self, terms: np.ndarray, sizes: np.ndarray, toxic: np.ndarray) -> ToxicTerms:
        owner = np.repeat(toxic, sizes)
        seen, others = (np.bincount(terms[owner == x], minlength=_TERMS) for x in (True, False))
        self.weights = np.log((seen + 2) / (others * toxic.sum() / max((~toxic).sum(), 1) + 2))
        return self

    def score(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        out, some = np.zeros(len(sizes)), sizes > 0
        if some.any():
            out[some] = np.maximum(np.maximum.reduceat(self.weights[terms], (np.cumsum(sizes) - sizes)[some]), 0)
        return out


class Logistic:
    """Logistic regression with a small penalty, fitted by Newton's method on scaled columns."""

    def fit(self, rows: np.ndarray, good: np.ndarray, rounds: int = 12) -> Logistic:
        self.middle, self.width = rows.mean(axis=0), rows.std(axis=0)
        self.middle[self.width == 0], self.width[self.width == 0] = 0, 1
        self.weights = np.zeros(rows.shape[1])
        x = (rows - self.middle) / self.width
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
            self.weights += np.linalg.solve(curve, x.T @ (good - p) - self.weights)
        return self

    def score(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.middle) / self.width @ self.weights


class CoTraining:
    """Both views after some rounds of mutual labelling, with their calibrated combination."""

    def __init__(self, terms: list[np.ndarray], pages: np.ndarray, good: np.ndarray, toxic: np.ndarray, rounds: int, most_lost: float):
        """``good`` is 1, 0 (as for all ``toxic`` rows) or, for unlabelled rows, -1."""
        known = np.flatnonzero(good >= 0)
        held = known[1::2]
        fitted = ~np.isin(np.arange(len(good)), held)
        # Toxic documents may well look like good ones, so the views learn nothing from them.
        labels = {"text": np.where(fitted & ~toxic, good, -1)}
        labels["page"] = labels["text"].copy()
        sizes = np.array([len(x) for x in terms])
        flat = np.concatenate(terms)
        free = good < 0
        own = fitted & ~free
        self.toxic = ToxicTerms().fit(flat[np.repeat(own, sizes)], sizes[own], toxic[own])
        for turn in range(rounds + 1):
            own = {view: x >= 0 for view, x in labels.items()}
            some = own["text"]
            self.text = TextView().fit(flat[np.repeat(some, sizes)], sizes[some], labels["text"][some] == 1)
            self.page = Logistic().fit(pages[own["page"]], labels["page"][own["page"]])
            scores = {"text": self.text.score(flat, sizes), "page": self.page.score(pages)}
            if turn == rounds:
                break
            for teacher, learner in (("text", "page"), ("page", "text")):
                left = np.flatnonzero(free & (labels[learner] < 0))
                order = left[np.argsort(scores[teacher][left], kind="stable")]
                bad = max(1, round(len(order) * 0.2 * (good[known[~toxic[known]]] == 0).mean()))
                labels[learner][order[:bad]] = 0
                labels[learner][order[len(order) - round(len(order) * 0.2) + bad :]] = 1
        clean = held[good[held] == 1]
        self.limit = -lenient_threshold(-self.toxic.score(flat, sizes)[clean], np.ones(len(clean), bool), most_lost)
        held = held[~toxic[held]]
        both = np.column_stack([scores["text"], scores["page"], np.ones(len(good))])[held]
        self.both = Logistic().fit(both, good[held])
        self.threshold = lenient_threshold(self.both.score(both), good[held] == 1, most_lost)

    def score(self, terms: np.ndarray, sizes: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, page = self.text.score(terms, sizes), self.page.score(pages)
        both = self.both.score(np.column_stack([text, page, np.ones(len(text))]))
        return text, page, np.where(self.toxic.score(terms, sizes) > self.limit, -np.inf, both)


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    places = np.column_stack([batch[x].to_numpy() for x in ("source", "lang")])
    for words in words_of(batch["text"]):
        terms, sizes = text_terms(words)
        yield words.row, terms, sizes, page_features(words, places[words.row : words.row + len(sizes)])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, terms, sizes, pages in _views(batch):
            ends = np.cumsum(sizes)
            found = pa.array([terms[b - n : b].tobytes() for b, n in zip(ends.tolist(), sizes.tolist())], pa.binary())
            own = [batch[x].slice(row, len(sizes)) for x in ("key", "good")]
            yield pa.RecordBatch.from_arrays([*own, found, pa.array([x.tobytes() for x in pages], pa.binary())], ["key", "good", "terms", "page"])


def classify_quality(
    docs: DataFrame, key: str, text: str, source: str, lang: str, labels: DataFrame,
    fit_rows: int = 6_000, pool_rows: int = 6_000, rounds: int = 3, most_lost: float = 0.005,
) -> DataFrame:
    """Score every document: key, text_score, page_score, quality (0 to 1) and kept.

    ``labels`` has the key, quality (1 good, 0 bad) and, if known, toxic (1 or 0);
    a toxic document counts as bad whatever its quality. At most about ``fit_rows``
    labelled and ``pool_rows`` unlabelled documents, chosen by hash, train the views.
    kept is false below the score that all but a share ``most_lost`` of the good
    documents held back reach, and for toxic documents, whose quality is about 0. Null texts count as empty, null sources and languages
    as one of their own. Unless good and bad labels exist, everything is kept and
    the scores are null.
    """
    place = {x: F.pmod(F.xxhash64(F.lit(x), F.col(y)), F.lit(_PLACES)).alias(x) for x, y in (("source", source), ("lang", lang))}
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), *place.values())
    is_toxic = F.col("toxic") == 1 if "toxic" in labels.columns else F.lit(False)
    known = labels.select(F.col(key).alias("key"), F.when(is_toxic, 0).otherwise(F.col("quality")).alias("quality"))
    toxic_keys = labels.where(is_toxic).select(F.col(key).alias("key"), F.lit(_TOXIC).alias("toxic")).distinct()
    sample = labelled_sample(rows, "key", known, "quality", fit_rows).join(toxic_keys, "key", "left")
    sample = sample.select("key", "text", "source", "lang", F.coalesce("toxic", "good").alias("good"))
    share = int(1_000_000 * pool_rows / max(rows.count(), 1))
    pool = rows.where(F.pmod(F.xxhash64(F.lit("pool"), "key"), F.lit(1_000_000)) < share).join(known, "key", "left_anti")
    examples = sample.unionByName(pool.withColumn("good", F.lit(-1))).select("key", "text", "source", "lang", F.col("good").cast("int"))
    found = examples.mapInArrow(_examples, "key bigint, good int, terms binary, page binary").toPandas().sort_values(["key", "terms"])
    toxic = found["good"].to_numpy() == _TOXIC
    good = np.where(toxic, 0, found["good"].to_numpy())
    if min((good == 1).sum(), (good == 0).sum()) < 4:
        empty = F.lit(None).cast("double")
        return rows.select("key", empty.alias("text_score"), empty.alias("page_score"), empty.alias("quality"), F.lit(True).alias("kept"))
    terms = [np.frombuffer(x, np.uint16) for x in found["terms"]]
    model = CoTraining(terms, np.stack([np.frombuffer(x) for x in found["page"]]), good, toxic, rounds, most_lost)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, terms, sizes, pages in _views(batch):
                text_score, page_score, both = model.score(terms, sizes, pages)
                quality = 1 / (1 + np.exp(-np.clip(both, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(row, len(sizes)), *map(pa.array, (text_score, page_score, quality, both >= model.threshold))],
                    ["key", "text_score", "page_score", "quality", "kept"])

    return rows.mapInArrow(score, "key bigint, text_score double, page_score double, quality double, kept boolean")


def documents_by_quality(spark, folder: str) -> DataFrame:
    """Quality score and verdict of the co-trained classifier for every document."""
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    return classify_quality(docs, "doc_id", "text", "source", "lang", labels).withColumnRenamed("key", "doc_id")
