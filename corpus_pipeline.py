"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left and returns documents
with the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.cotraining import classify_quality
from starloom.llm.frames import store
from starloom.llm.mixing import mix_sources
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.repeats import remove_repeats
from starloom.llm.tokens import default_tokenizer


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents that ``found`` does not reject."""
    rejected = found.where(~F.col("kept")).select(F.col("key").alias("_rejected"))
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, classify_quality(docs, "doc_id", "text", "source", "lang", labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the lowest id."""
    return _without(docs, near_duplicates(docs, "doc_id", "text"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that lower-numbered ones hold; those with nothing left go."""
    others = tuple(x for x in docs.columns if x not in ("doc_id", "text"))
    found = remove_repeats(docs, "doc_id", "text", carry=others)
    own = {x: F.col("carried")[x].alias(x) for x in others} | {"doc_id": F.col("key").alias("doc_id"), "text": F.col("text")}
    if "n_chars" in own:
        own["n_chars"] = F.length("text").cast("bigint").alias("n_chars")
    return found.where("n_words = 0 or n_removed < n_words").select(*(own[x] for x in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the last one of a source may be cut short."""
    drawn = mix_sources(docs, "doc_id", "source", "text")
    turns = F.transform(F.array_distinct(F.col("pieces")["pass"]), lambda turn: F.aggregate(
        F.filter("pieces", lambda x: x["pass"] == turn), F.lit(0).cast("bigint"), lambda s, x: s + x.n_words))
    drawn = drawn.dropDuplicates(["key"]).select(F.col("key").alias("_key"), F.col("size").alias("_size"), F.explode(turns).alias("_words"))
    found = docs.join(drawn, docs["doc_id"] == drawn["_key"])
    words = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
    text = F.when(F.col("_words") < F.col("_size"), F.array_join(F.slice(words, 1, F.col("_words").cast("int")), " ")).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast("bigint"))
    return found.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of 1024 token ids."""
    return pack_documents(docs, "doc_id", "text", default_tokenizer()).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
