"""Mixing of sources to target weights.

Each source's documents are put in a random order, one after the other, as an
endless loop of words that is cut into blocks. A source whose target is 1.4 times
its size gives all its blocks once and the first 0.4 again. How many blocks each
output shard gets from each source is drawn by a splitting tree: a node's blocks
are divided between its two halves by a multivariate hypergeometric draw, as if
they had all been shuffled, but without moving them. A shard then takes the next
blocks of each source and orders them by hash.

All of it is built-in expressions, and all chance comes from hashes, so a rerun
gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import store

_BINS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _uniform(*parts: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` out of ``total`` blocks are among ``marked`` ones, at a quantile ``chance``.

    Sums the terms of the distribution within 12 standard deviations of its middle.
    """

    def at(x: Column) -> Column:
        mean = x.n * x.k / F.greatest(x.t, F.lit(1))
        wide = 12 * F.sqrt(mean * (1 - x.k / F.greatest(x.t, F.lit(1)))) + 12
        low = F.greatest(F.lit(0), x.n + x.k - x.t, F.floor(mean - wide)).cast("bigint")
        high = F.least(x.n, x.k, F.ceil(mean + wide)).cast("bigint")

        def walk(limit: Column) -> Column:
            """From the lowest value up: the sum of terms so far and the value where it passes the limit."""
            def step(s, i):
                passed = s.sum + s.term > limit
                term = s.term * (x.k - i) * (x.n - i) / ((i + 1) * F.greatest(x.t - x.k - x.n + i + 1, F.lit(1)))
                return F.struct(
                    term.cast("double").alias("term"), (s.sum + s.term).alias("sum"),
                    F.when(s.value.isNull() & passed, i).otherwise(s.value).alias("value"),
                )
            first = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"), F.lit(None).cast("bigint").alias("value"))
            return F.aggregate(F.sequence(low, high), first, step)

        return F.coalesce(_let(walk(F.lit(float("inf"))).sum * x.u, lambda limit: walk(limit).value), high)

    return _let(F.struct(total.alias("t"), marked.alias("k"), drawn.alias("n"), chance.alias("u")), at)


def _left_half(level: int, seed: int) -> Column:
    """A multivariate hypergeometric draw of half of all blocks in ``quotas``, source by source."""
    total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda s, x: s + x)
    none = F.array().cast("array<bigint>")
    start = F.struct(total.alias("t"), F.floor(total / 2).cast("bigint").alias("n"), none.alias("out"))

    def draw(s: Column, item: Column) -> Column:
        drawn = hypergeometric(s.t, item.q, s.n, _uniform(F.lit(seed), F.lit(level), F.col("shard"), item.i))
        return _let(drawn, lambda k: F.struct((s.t - item.q).alias("t"), (s.n - k).alias("n"), F.concat(s.out, F.array(k)).alias("out")))

    return F.aggregate(F.transform("quotas", lambda q, i: F.struct(q.alias("q"), i.alias("i"))), start, draw).out


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Divide quotas of blocks among 2^levels shards: rows (shard, quotas) from one row (quotas).

    The shards differ by at most one block for each level, and each source's
    shares add up to its quota.
    """
    nodes = quotas.select(F.lit(0).cast("bigint").alias("shard"), "quotas")
    for level in range(levels):
        left = nodes.withColumn("left", _left_half(level, seed))
        right = F.zip_with("quotas", "left", lambda q, k: q - k)
        halves = left.select("shard", F.posexplode(F.array("left", right)).alias("side", "quotas"))
        nodes = halves.select((F.col("shard") * 2 + F.col("side")).alias("shard"), "quotas")
    return nodes


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target of each source from rows (source, source_size).

    Sources by code point, null last, take the weights in turn. Together they get
    ``share`` of all sizes, none more than ``most`` times its own: what is above goes
    to the others by weight. That is one level for all weights, the highest that
    any number of capped sources leaves.
    """
    every = Window.partitionBy()  # one row for each source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("number", place).withColumn("cap", most * F.col("source_size"))
    before = Window.orderBy(F.col("cap") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    leveled = weighted.withColumn("level", level)
    target = F.least("cap", F.col("weight") * F.max("level").over(every))
    return leveled.select("source", "source_size", "number", target.alias("target"))


def mix_sources(
    docs: DataFrame, key: str, source: str, text: str, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
    most: float = 2.0, levels: int = 4, block_words: int = 1024, seed: int = 1,
) -> DataFrame:
    """Draw a mix of all documents, to be written as 2^levels shards.

    Returns one row per document: key, source, size (words), source_size, target
    (words the mix wants from the source) and pieces, the blocks or parts of blocks
    that the mix takes from it: (pass, first_word, n_words, shard, place), where
    place orders the pieces of a shard. A document is taken at most ``most`` times,
    rounded up. Null texts and texts without words have size 0 and no pieces. A null
    source is a source of its own; rows that repeat a key are separate documents.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    order = F.xxhash64(F.lit(seed), "key", "size")
    sized = store(sized, "sizes")  # so that the texts are read once
    sized = sized.withColumn("order", order).withColumn("bin", F.pmod("order", F.lit(_BINS)))
    # A source's running total: within random bins of it, then over the bins' totals.
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("bin_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))

    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    targets = targets.withColumn("wanted", F.floor("target").cast("bigint"))
    quota = F.ceil(F.col("wanted") / block_words).cast("bigint")
    listed = targets.agg(F.array_sort(F.collect_list(F.struct("number", quota.alias("quota")))).quota.alias("quotas"))
    shards = split_quotas(listed, levels, seed).select("shard", F.posexplode("quotas").alias("number", "quota"))
    # For each source, the number of its blocks in this and all earlier shards.
    ends = shards.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("shard", "quota"))).quota.alias("shares"))
    ends = ends.select("number", F.aggregate(
        "shares", F.array(F.lit(0).cast("bigint")), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x))
    ).alias("ends"))
    plan = targets.join(ends, "number").withColumnRenamed("source", "of")
    plan = bins.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("bin").alias("part"), "bin_start", "source_size", "target", "wanted", "ends")

    within = Window.partitionBy("source", "bin").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    found = placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("part")))
    found = found.withColumn("start", F.col("bin_start") + F.col("before"))

    def taken(turn: Column) -> Column:
        """Pieces of one pass over the source, cut where blocks end."""
        first = turn * F.col("source_size") + F.col("start")
        end = F.least(first + F.col("size"), F.col("wanted"))
        blocks = F.sequence(F.floor(first / block_words), F.floor((end - 1) / block_words))

        def piece(block: Column) -> Column:
            a, b = F.greatest(first, block * block_words), F.least(end, (block + 1) * block_words)
            shard = F.size(F.filter("ends", lambda x: x <= block)) - 1
            return F.struct(
                turn.cast("int").alias("pass"), (a - first).alias("first_word"), (b - a).alias("n_words"), shard.alias("shard"),
                F.xxhash64(F.lit(seed), F.col("source"), block).alias("place"))

        return F.when(end > first, F.transform(blocks, piece)).otherwise(F.array())

    passes = F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))
    pieces = F.when(F.col("size") > 0, F.flatten(F.transform(passes, taken)))
    kind = "array<struct<pass:int,first_word:bigint,n_words:bigint,shard:int,place:bigint>>"
    return found.select("key", "source", "size", "source_size", "target", F.coalesce(pieces.cast(kind), F.array().cast(kind)).alias("pieces"))


def mixed_documents(spark, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    found = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "source", "text")
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda s, x: s + x.n_words)
    return found.select(F.col("key").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
