"""Clustering of vectors around integer centroids, in built-in expressions only.

Components are scaled and rounded down to integers, so sums and distances are exact
and a run gives the same clusters however the rows are dealt. The centroids are
literals in the query plan; each round sends their sums and counts to Spark's driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import store


class Clusters(NamedTuple):
    """``members`` (key, cluster, distance) and ``centroids`` (cluster, centroid, cluster_inertia, inertia)."""

    members: DataFrame
    centroids: DataFrame


def _sum(values: Column, start: int = 0) -> Column:
    return F.aggregate(values, F.lit(start).cast("bigint"), lambda total, x: total + x)


def _nearest(point: Column, centroids: list[list[int]]) -> Column:
    """Struct (rest, cluster) of the nearest centroid, ties to the smaller number.

    A squared distance is the point's own square, which is the same for all centroids,
    and the rest: the centroid's square minus twice the product of both.
    """
    return F.array_min(F.array(*(
        F.struct(
            _sum(F.zip_with(point, F.lit(np.array([-2 * y for y in x], np.int64)), lambda a, b: a * b), sum(y * y for y in x)).alias("rest"),
            F.lit(i).alias("cluster"),
        )
        for i, x in enumerate(centroids)
    )))


def cluster(
    vectors: DataFrame, key: str, vector: str, size: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> Clusters:
    """Cluster the vectors of ``size`` finite components; others, and null ones, take no part.

    A component x becomes floor(scale * x). The first centroids are the vectors whose
    key has the smallest SHA-256 after ``seed`` and a colon; rows with a null key come
    last there. A round assigns every vector to its nearest centroid, ties to the
    smaller number, and moves each centroid to floor(mean) of its vectors; one without
    vectors stays. After the last round all vectors are assigned again.

    Every row is a member of its own, also one that repeats a key or a vector. With
    fewer vectors than ``clusters`` there are as many clusters as vectors, some of them
    empty if vectors are equal; an empty table gives none. A square or a sum
    beyond 64 bits fails the job.
    """
    spark, name = vectors.sparkSession, F.col(key).cast("string")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(key).alias("key"), F.sha2(F.concat(F.lit(f"{seed}:"), name), 256).alias("deal"), F.col(vector).cast("array<double>").alias("vector"))
    points = rows.where((F.size("vector") == size) & finite)
    points = store(points.select("key", "deal", F.transform("vector", lambda x: F.floor(x * scale)).alias("point")), "points")

    first = points.orderBy(F.col("deal").asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = [x.point for x in first]
    if not centroids:
        nothing = spark.createDataFrame([], "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint")
        return Clusters(points.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), nothing)

    for _ in range(rounds):
        assigned = points.select("point", _nearest(F.col("point"), centroids)["cluster"].alias("cluster"))
        sums = assigned.groupBy("cluster").agg(F.count("*"), *(F.sum(F.get("point", F.lit(i))) for i in range(size)))
        for number, count, *totals in sums.collect():
            centroids[number] = [x // count for x in totals]

    square = _sum(F.transform("point", lambda x: x * x))
    members = points.select("key", square.alias("square"), _nearest(F.col("point"), centroids).alias("near"))
    members = members.select("key", "near.cluster", (F.col("square") + F.col("near.rest")).alias("distance"))
    members = store(members, "members")
    inertia = {x.cluster: x.inertia for x in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = [(i, x, inertia.get(i, 0), sum(inertia.values())) for i, x in enumerate(centroids)]
    return Clusters(members, spark.createDataFrame(found, "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint"))


def clustered_embeddings(spark, folder: str) -> DataFrame:
    """Cluster of every embedding with its distance, and a checksum of the cluster's centroid."""
    found = cluster(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    checksum = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    centroids = found.centroids.select("cluster", "cluster_inertia", "inertia", checksum)
    members = found.members.withColumnRenamed("key", "vec_id")
    return members.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
