"""Operators against brute-force versions on small rows, including ties, NULLs and a hot key."""

import random

from pyspark.sql import functions as F
from starloom.operators.dedupe import first_per_key
from starloom.operators.merge import insert_if_absent
from starloom.operators.profile import conflicting_keys, profile_columns, profile_columns_approx
from starloom.operators.reshape import stack_columns
from starloom.operators.sequence import with_group_sequence_id, with_running_total, with_sequence_id


def test_sequence_id_equals_row_number_for_any_partitioning(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(100000), 3000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string")
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts in (1, 3, 7, 16):
        got = with_sequence_id(df.repartition(parts), ["k"], "id", partitions=parts).collect()
        assert {r.k: r.id for r in got} == expected
        assert len(got) == len(keys)


def test_sequence_id_start_and_hot_values(spark):
    # A third of the rows share one value of the leading sort column.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(900)]
    df = spark.createDataFrame(rows, "a long, b long")
    expected = {(a, b): i + 101 for i, (a, b) in enumerate(sorted(rows))}
    got = with_sequence_id(df, ["a", "b"], "id", start=101, partitions=5).collect()
    assert {(r.a, r.b): r.id for r in got} == expected


def test_group_sequence_id(spark):
    rows = [("x", "b"), ("x", "a"), ("y", "c"), ("x", "c"), ("y", "a")]
    df = spark.createDataFrame(rows, "g string, n string")
    numbered = with_group_sequence_id(df, ["g"], ["n"], "id", partitions=3)
    got = {(r.g, r.n): r.id for r in numbered.collect()}
    assert got == {("x", "a"): 1, ("x", "b"): 2, ("x", "c"): 3, ("y", "a"): 1, ("y", "c"): 2}


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, (i * 37) % 11) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, n long")
    numbered = with_running_total(df, ["seq"], "n", "before", partitions=4)
    got = {r.seq: r.before for r in numbered.collect()}
    total = 0
    for seq, n in rows:
        assert got[seq] == total
        total += n


def test_first_per_key_takes_whole_earliest_row_with_nulls(spark):
    rows = [(7, 3, "late", "x"), (7, 1, None, "y"), (8, 2, "only", None), (7, 2, "mid", "z")]
    df = spark.createDataFrame(rows, "k int, row_id long, a string, b string")
    got = {r.k: (r.row_id, r.a, r.b) for r in first_per_key(df, ["k"], "row_id").collect()}
    assert got == {7: (1, None, "y"), 8: (2, "only", None)}


def test_insert_if_absent_keeps_ids_and_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "Unknown"), (2, "Acme")], "brand_id long, brand_name string")
    new = spark.createDataFrame([("acme",), ("Acme",), ("Zed",), ("Bolt",), ("Zed",)], "brand_name string")
    once = insert_if_absent(existing, new, ["brand_name"], "brand_id")
    assert sorted(map(tuple, once.collect())) == [(1, "Unknown"), (2, "Acme"), (3, "Bolt"), (4, "Zed"), (5, "acme")]
    twice = insert_if_absent(once, new, ["brand_name"], "brand_id")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_stack_columns_keeps_nulls_and_padding(spark):
    df = spark.createDataFrame([(1, " A ", None)], "row_id long, x string, y string")
    got = sorted(map(tuple, stack_columns(df, ["row_id"], [("x", "first"), ("y", "second")], "role", "v").collect()))
    assert got == [(1, "first", " A "), (1, "second", None)]


def test_profile_exact_and_approx(spark):
    rows = [(None, "a"), ("", "a"), ("  ", " a "), ("x", "A"), (" x", "\ta")]
    df = spark.createDataFrame(rows, "c1 string, c2 string")
    exact = {r.column_name: (r.rows, r.nulls, r.blanks, r.distinct_values) for r in profile_columns(df, ["c1", "c2"]).collect()}
    assert exact == {"c1": (5, 1, 2, 1), "c2": (5, 0, 0, 3)}
    approx = {r.column_name: r.distinct_approx for r in profile_columns_approx(df, ["c1", "c2"]).collect()}
    assert approx == {"c1": 1, "c2": 3}


def test_conflicting_keys_treat_null_as_equal(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "a", None), (2, "a", "b"), (3, None, None)]
    df = spark.createDataFrame(rows, "k int, x string, y string")
    got = conflicting_keys([("thing", df, F.col("k"), [F.col("x"), F.col("y")])]).collect()
    assert [(r.entity, r.source_id, r.rows, r.variants) for r in got] == [("thing", 2, 2, 2)]
