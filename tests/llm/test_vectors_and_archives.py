"""Nearest vectors against brute force, and ARC files through the converter."""

import gzip
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.archives import convert_archives, digest, read_warc
from starloom.llm.frames import deal
from starloom.llm.nearest import nearest


def test_nearest(spark):
    points = np.random.default_rng(2).standard_normal((1500, 16)).astype(np.float32)
    points[200:700] = points[3]  # a third of all rows are one vector
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "id bigint, v array<float>")
    found = {}
    for r in nearest(vectors, "id", "v", F.col("id") % 20 == 0, 10).orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append((r.key, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, own in found.items():
        scores = points.astype(float) @ points[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores.round(9)))[:10].tolist()
        hits += len({k for k, _ in own} & set(best))
        assert len(own) == 10 and all(s == pytest.approx(scores[k]) for k, s in own)
    assert hits / 10 / len(found) >= 0.9
    assert nearest(vectors.limit(0), "id", "v", F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [2, 20, 50])
def test_nearest_in_small_tables(spark, n):
    points = np.random.default_rng(n).standard_normal((n, 16))
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(i, points[0].tolist()) for i in range(n, n + 30)]
    for some, k in ((rows[:n], 20), (rows, 40)):
        found = {}
        for r in nearest(spark.createDataFrame(some, "id bigint, v array<double>"), "id", "v", F.col("id") < n, k).collect():
            found.setdefault(r["query"], set()).add(r.key)
        hits = 0
        for query in range(n):
            scores = np.array([x for _, x in some]) @ points[query]
            best = [x for x in np.lexsort((np.arange(len(some)), -scores.round(9))).tolist() if x != query][:k]
            assert len(found[query]) == len(best)
            hits += len(found[query] & set(best)) / len(best)
        assert hits / n >= (0.95 if n > k else 1)


def test_arc_files_of_both_versions(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    page = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
    # Made-up archives: equal and empty payloads, payloads that look like headers, a record without HTTP.
    first = [("http://a.example/1", page + b"same"), ("http://a.example/2", page + b"\r\n\r\nx 1 2 3 4\n"), ("dns:a.example", b"a.example 1.2.3.4")]
    second = [("http://b.example/ with blank", page + b"same"), ("http://b.example/2", page)]
    for name, version, records in (("one.arc", 1, first), ("two.arc.gz", 2, second)):
        more = " 200 - - 0 two.arc" if version == 2 else ""
        about = f"{version} 0 test\nURL ...\n".encode()
        out = f"filedesc://{name} 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about + b"\n"
        for url, content in records:
            out += f"{url} 1.2.3.4 20010203040506 text/html{more} {len(content)}\n".encode() + content + b"\n"
        with (gzip.open if version == 2 else open)(f"{folder}/{name}", "wb") as file:
            file.write(out)
    files = spark.createDataFrame([(f"{folder}/one.arc",), (f"{folder}/two.arc.gz",)], "path string")
    found = {r.fields.get("WARC-Target-URI"): r for r in read_warc(convert_archives(files, F.col("url"))).collect()}
    assert len(found) == 6  # both version records have no address
    kept, again = found["http://b.example/ with blank"], found["http://a.example/1"]
    assert (kept.fields["WARC-Type"], bytes(kept.payload), kept.fields["WARC-Date"]) == ("response", b"same", "2001-02-03T04:05:06Z")
    assert (again.fields["WARC-Type"], again.fields["WARC-Refers-To"], bytes(again.payload)) == ("revisit", kept.fields["WARC-Record-ID"], b"")
    assert again.fields["WARC-Payload-Digest"] == "sha1:" + digest(b"same")
    assert bytes(found["http://a.example/2"].payload) == b"\r\n\r\nx 1 2 3 4\n"
    assert all(r.digest == digest(bytes(r.payload)) for r in found.values())
    nothing = convert_archives(files.limit(0), F.col("url"))
    assert (nothing.count(), read_warc(nothing).count()) == (0, 0)
    assert (found["dns:a.example"].fields["WARC-Type"], bytes(found["http://b.example/2"].payload)) == ("resource", b"")


def test_files_are_dealt_over_the_cluster(spark):
    names = spark.createDataFrame([(f"file {i}",) for i in range(40)], "path string").coalesce(1)
    tasks = deal(names, "path", names).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 20  # hashes of some names agree
    assert deal(names.limit(0), "path", names.limit(0)).count() == 0
