"""Vector groups, integer clusters and reordered texts, each against a plain version on small made-up rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import vector_duplicates as duplicates
from starloom.llm.centroids import cluster, clustered_embeddings
from starloom.llm.infilling import original, reorder_for_infilling
from starloom.llm.vector_duplicates import vector_duplicates


def _groups(rows, cosine):
    """Links and lowest reachable key of each row, from all pairs."""
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array([*v, *[0] * (16 - len(v))], float)
        return v / np.linalg.norm(v)

    own = [unit(v) if key is not None and label is not None else None for key, v, label, *_ in rows]
    links = [[j for j, b in enumerate(own) if j != i and a is not None and b is not None and rows[i][2] == rows[j][2] and a @ b >= cosine] for i, a in enumerate(own)]
    lowest = [x[0] for x in rows]
    while True:
        new = [min(lowest[j] for j in [i, *x]) for i, x in enumerate(links)]
        if new == lowest:
            return sorted((str(x[0]), len(n), str(c), x[0] == c) for x, n, c in zip(rows, links, lowest))
        lowest = new


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: chains of near copies, a large group of near copies, exact and scaled copies, odd values."""
    chance = np.random.default_rng(5)
    points = chance.standard_normal((700, 16)).astype(np.float32)
    for i in range(1, 40):  # each near the one before it
        points[i] = points[i - 1] + 0.15 * np.linalg.norm(points[i - 1]) * chance.standard_normal(16) / 4
    points[100:300] = points[100] + 0.05 * chance.standard_normal((200, 16))
    points[300:450] = points[300]
    points[450] = points[300] * 3
    rows = [(i, x.tolist(), int(i % 5 > 0)) for i, x in enumerate(points)]
    same = points[300].tolist()
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan"), *same[1:]], 1), (903, [None, *same[1:]], 1), (904, same, None), (None, same, 1), (7, same, 1), (905, [1.0, 2.0], 1), (906, [1.0, 2.0, 0.0], 1), (907, [], 1)]
    return [(*x, "clash", 0) for x in rows]


_SCHEMA = "id bigint, v array<float>, kind int, component string, node int"


@pytest.mark.parametrize("small", [False, True])
def test_vector_groups(spark, vectors, small, monkeypatch):
    if small:  # many lists, and parts of lists
        monkeypatch.setattr(duplicates, "_LIST", 20)
        monkeypatch.setattr(duplicates, "_PART", 30)
    found = vector_duplicates(spark.createDataFrame(vectors, _SCHEMA).repartition(3), "id", "v", "kind").collect()
    assert sorted((str(r.key), r.n_links, str(r.component), r.kept) for r in found) == _groups(vectors, 0.98)


def test_vector_groups_without_rows(spark):
    nothing = spark.createDataFrame([], _SCHEMA)
    assert vector_duplicates(nothing, "id", "v", "kind").count() == 0
    odd = spark.createDataFrame([(1, None, 1, "", 0), (2, [0.0], 1, "", 0)], _SCHEMA)
    assert sorted(map(tuple, vector_duplicates(odd, "id", "v", "kind").collect())) == [(1, 0, 1, True), (2, 0, 2, True)]


def _clusters(rows, size, k, rounds, scale=64):
    kept = {key: [int(np.floor(scale * x)) for x in v] for key, v, *_ in rows if v and len(v) == size and all(x is not None and np.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda x: hashlib.sha256(f"1:{x}".encode()).hexdigest())[:k]
    centroids = [kept[x] for x in first]

    def near(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = {key: near(v)[1] for key, v in kept.items()}
        for i in range(len(centroids)):
            some = [kept[key] for key, c in own.items() if c == i]
            if some:
                centroids[i] = [sum(x) // len(some) for x in zip(*some)]
    return {key: near(v)[::-1] for key, v in kept.items()}, centroids


def test_clusters(spark):
    chance = np.random.default_rng(3)
    rows = [(i, chance.standard_normal(6).round(1).tolist()) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 320)]  # a hot vector
    rows += [(400, None), (401, [1.0] * 5), (402, [1.0, None] * 3), (403, [float("inf")] * 6), (404, [0.0] * 6), (405, [])]
    for some, k in ((rows, 7), (rows[190:215], 30)):
        frame = spark.createDataFrame([(*x, "clash") for x in some], "id bigint, v array<double>, point string").repartition(4)
        found = cluster(frame, "id", "v", size=6, clusters=k)
        members, centroids = _clusters(some, 6, k, 3)
        assert {r.key: (r.cluster, r.distance) for r in found.members.collect()} == members
        about = {r.cluster: r for r in found.centroids.collect()}
        assert [about[i].centroid for i in range(len(centroids))] == centroids
        for i, r in about.items():
            own = [d for c, d in members.values() if c == i]
            assert (r.cluster_inertia, r.inertia) == (sum(own), sum(d for _, d in members.values()))
    empty = cluster(frame.limit(0), "id", "v", size=6)
    assert (empty.members.count(), empty.centroids.count()) == (0, 0)


def test_clustered_embeddings(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    members, centroids = _clusters(rows, 64, 16, 3)
    sums = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids]
    found = {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in clustered_embeddings(spark, odd).collect()}
    assert found == {key: (c, d, sums[c]) for key, (c, d) in members.items()}


_UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _reordered(key, text):
    text = text or ""
    units = _UNIT.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_reordered_for_infilling(spark):
    # Made-up texts with odd spaces, letters of one to four bytes, markers and parts of markers.
    pieces = ["a", "word", " ", "  ", "\n", "\t\x0b", "é", "漢字", "😀", "\xa0", "\x85", "\x1c", "\0", "<", "P>", "<P", ">", "\x0e", "\x08", "!", "\x7f", "ÿ"]
    chance = np.random.default_rng(1)
    texts = ["".join(chance.choice(pieces, chance.integers(0, 40))) for _ in range(600)]
    texts += [None, "", " ", "\n\n", "x", "<P>", "a <S> b", "a<M", "word " * 300_000, "x" * 100_001, " " * 70_000]
    rows = [(i, x, "clash") for i, x in enumerate(texts)] + [(5, "once more", ""), (5, "once more", "")]
    docs = spark.createDataFrame(rows, "id bigint, t string, form string").repartition(3)
    found = reorder_for_infilling(docs, "id", "t").withColumn("back", original(F.col("text"), F.col("form"))).collect()
    assert sorted((r.key, *r[1:6]) for r in found if r.key != 5) == sorted((k, *_reordered(k, t)) for k, t, _ in rows if k != 5)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert sorted((r.key, r.back) for r in found) == sorted((k, t or "") for k, t, _ in rows)
    assert reorder_for_infilling(docs.limit(0), "id", "t").count() == 0
