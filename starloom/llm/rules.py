"""Quality rules on document statistics, with an isolation forest for odd combinations.

Fixed rules reject documents that are too short or repeat themselves. What passes
is judged by how few random splits of the statistics set it apart from labelled
documents: odd documents have short paths through the trees. The labels then say
how short a path may be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import store
from starloom.llm.labelled import labelled_documents
from starloom.llm.words import SpanHashes, Words, mix, windows, words_of
from starloom.operators.sequence import with_running_total

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?.,;:-_=+~^@/\\()[]{}\"'`"))
_STARTS = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a character
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]
TREES, TREE_ROWS, DEPTH = 199, 256, 8


def _repeats(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For elements of texts: one index for equal elements of a text, the first of each, and how often it occurs."""
    own = mix(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    _, first, place, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    return place, first, counts


def statistics(words: Words) -> dict[str, np.ndarray]:
    """The statistics of each text."""
    n, data, offsets = len(words.counts), words.data, words.offsets

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])

    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.union1d(offsets[:-1], breaks + 1), np.union1d(offsets[1:], breaks)
    starts = starts[starts < len(data)]
    starts = starts[data[starts] != 10]  # without empty lines
    ends = ends[np.searchsorted(ends, starts, "right")]
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    line_texts = np.searchsorted(offsets, starts, "right") - 1
    first = _repeats(SpanHashes(data).of(starts, ends), line_texts)[1] if len(starts) else starts
    lines = np.bincount(line_texts, minlength=n)

    hashes, at = windows(words, 3)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    if len(at):
        place, _, counts = _repeats(hashes, words.texts[at])
        again = at[counts[place] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + 3, -1)
    covered = np.cumsum(covered[:-1]) > 0
    return {
        "n_words": words.counts,
        "word_chars": count(_STARTS[data] & (np.cumsum(inside[:-1]) > 0)),
        "n_symbols": count(_SYMBOLS[data]),
        "n_dup_lines": lines - np.bincount(line_texts[first], minlength=n),
        "n_repeat_words": np.diff(np.concatenate(([0], np.cumsum(covered)))[words.first]),
        "n_marks": count(_MARKS[data]),
    }


def document_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The statistics of every document; all 0 for null texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                found = statistics(words)
                own = batch["key"].slice(words.row, len(words.counts))
                yield pa.RecordBatch.from_arrays([own, *(pa.array(found[x], pa.int64()) for x in STATISTICS)], ["key", *STATISTICS])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(measure, "key bigint, " + ", ".join(f"{x} bigint" for x in STATISTICS))


def features(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Mean word length and the shares of symbols and punctuation, on a logarithmic scale.

    Repetition stays out: the fixed rules judge it, and good documents differ widely in it.
    """
    words, chars = np.maximum(rows["n_words"], 1), np.maximum(rows["word_chars"], 1)
    return np.log10(np.column_stack([rows["word_chars"] / words, rows["n_symbols"] / chars, rows["n_marks"] / chars]) + 1e-3)


def _rest(n: int) -> float:
    """Mean length of the paths that would separate n more rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_tree(rows: np.ndarray, chance: np.random.Generator, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and split of each node of one random tree over the rows, and the length of the paths that end there.

    Children of node i are 2i + 1 and 2i + 2. Lengths are shares of the usual one for so many rows.
    """
    size = (2 << depth) - 1
    feature, split, length = np.zeros(size, np.int32), np.full(size, np.nan), np.zeros(size)
    usual = max(_rest(len(rows)), 1)

    def grow(node: int, level: int, rows: np.ndarray) -> None:
        low, high = rows.min(axis=0), rows.max(axis=0)
        apart = np.flatnonzero(high > low)
        if level == depth or not len(apart):
            length[node] = (level + _rest(len(rows))) / usual
            return
        one = chance.choice(apart)
        at = chance.uniform(low[one], high[one])
        feature[node], split[node] = one, at
        left = rows[:, one] <= at
        grow(2 * node + 1, level + 1, rows[left])
        grow(2 * node + 2, level + 1, rows[~left])

    grow(0, 0, rows)
    return feature, split, length


def deal_over_trees(labelled: DataFrame, documents: int) -> DataFrame:
    """The statistics of all ``documents`` rows, dealt over the trees.

    Few rows take part in several trees each, so that a tree has about ``TREE_ROWS`` of them or more.
    """
    copies = min(TREES, -(-TREES * TREE_ROWS // documents))
    # TREES is prime, so steps of any length reach each tree once.
    first, step = (F.pmod(F.xxhash64(F.lit(x), "key"), F.lit(n)) for x, n in (("first", TREES), ("step", TREES - 1)))
    turns = F.sequence(F.lit(0), F.lit(copies - 1))
    return labelled.select(*STATISTICS, F.explode(F.transform(turns, lambda i: F.pmod(first + i * (step + 1), F.lit(TREES)))).alias("tree"))


def grow_forest(labelled: DataFrame, documents: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Isolation trees over the statistics of all ``documents`` rows; Spark grows each where its rows are."""

    def grow(table: pa.Table) -> pa.Table:
        rows = features({x: table[x].to_numpy() for x in STATISTICS})
        rows = rows[np.lexsort(rows.T)]  # rows may come in any order
        tree = table["tree"][0].as_py()
        return pa.table([pa.array([x]) for x in (tree, *grow_tree(rows, np.random.default_rng(tree)))], ["tree", "feature", "split", "length"])

    grown = deal_over_trees(labelled, documents).groupBy("tree").applyInArrow(grow, "tree bigint, feature array<int>, split array<double>, length array<double>").collect()
    return [(np.array(x.feature), np.array(x.split), np.array(x.length)) for x in sorted(grown, key=lambda x: x.tree)]


def normality(forest: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """Mean path length over the usual one: low for odd rows."""
    total = np.zeros(len(rows))
    for feature, split, length in forest:
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            inner = ~np.isnan(split[node])
            right = rows[np.arange(len(rows)), feature[node]] > split[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        total += length[node]
    return total / len(forest)


def value_at(rows: DataFrame, column: str, rank: int) -> float:
    """The value at a rank, from 0, among all rows in ascending order."""
    values = with_running_total(rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")), [column], "n", "before")
    return values.where((F.col("before") <= rank) & (rank < F.col("before") + F.col("n"))).first()[column]


def judge_documents(docs: DataFrame, key: str, text: str, labels: DataFrame, most_lost: float = 0.005) -> DataFrame:
    """Statistics of every document, base_failed, normality and kept.

    base_failed: under 50 words, or over half of the words in repeated three-word
    runs. Others are kept unless their normality is below that of all but a share
    ``most_lost`` of the good labelled documents. ``labels`` has the key and quality
    (1 good, 0 bad); all labelled documents that pass the fixed rules shape the forest,
    and all good ones of them the threshold. Without usable labels only the fixed rules
    decide. Null and empty texts fail them.
    """
    found = store(document_statistics(docs, key, text), "statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    renamed = labels.select(F.col(key).alias("key"), "quality")
    labelled = store(labelled_documents(found.where(~F.col("base_failed")), "key", renamed, "quality"), "labelled")
    sizes = labelled.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("good") == 1).alias("good")).first()
    if not sizes["good"]:
        return found.withColumn("normality", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    forest = grow_forest(labelled, sizes["all"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normal = normality(forest, features({x: batch[x].to_numpy() for x in STATISTICS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(normal)], [*batch.schema.names, "normality"])

    def scored(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(score, ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in rows.schema) + ", normality double")

    good = scored(labelled.where("good = 1").select(*STATISTICS))
    threshold = value_at(good.select("normality"), "normality", int(most_lost * sizes["good"]))
    return scored(found).withColumn("kept", ~F.col("base_failed") & (F.col("normality") >= threshold))


def documents_by_rules(spark, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", labels).withColumnRenamed("key", "doc_id")
