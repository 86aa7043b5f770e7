"""Column functions on small hand-built rows, including awkward values."""

import datetime
from decimal import Decimal

import pytest

from starloom.functions import (
    clean, date_key, hash_key, is_date_text, is_decimal_text, is_int_text, key_text, or_default,
    parse_date, parse_if_present, to_decimal, to_int, trim_spaces,
)

NBSP = " "


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_trim_and_clean_keep_tabs_and_no_break_spaces(spark):
    df = one_col(spark, [None, "", "   ", " Acme  ", "\tAcme", f"Acme{NBSP}", "acme"])
    got = df.select(trim_spaces("v").alias("t"), clean("v").alias("c"), or_default("v", "Unknown").alias("d")).collect()
    assert [r.t for r in got] == [None, "", "", "Acme", "\tAcme", f"Acme{NBSP}", "acme"]
    assert [r.c for r in got] == [None, None, None, "Acme", "\tAcme", f"Acme{NBSP}", "acme"]
    assert [r.d for r in got] == ["Unknown", "Unknown", "Unknown", "Acme", "\tAcme", f"Acme{NBSP}", "acme"]


def test_trim_is_idempotent(spark):
    df = one_col(spark, ["  a b  ", " \t x ", None])
    once = df.select(trim_spaces("v").alias("v"))
    twice = once.select(trim_spaces("v").alias("v"))
    assert once.collect() == twice.collect()


def test_to_int_accepts_padded_keys_and_blank_optional(spark):
    df = one_col(spark, [" 0500", "500", "-7", "+3", "", "   ", None])
    assert [r[0] for r in df.select(to_int("v")).collect()] == [500, 500, -7, 3, None, None, None]


@pytest.mark.parametrize("bad", ["1.0", "\t5", "n/a", "2147483648", "1e3", "34.0"])
def test_to_int_fails_on_bad_text(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(to_int("v")).collect()


def test_int_validity_flags(spark):
    df = one_col(spark, ["12", " 12 ", "1.0", "\t5", "2147483647", "2147483648"])
    assert [r[0] for r in df.select(is_int_text("v")).collect()] == [True, True, False, False, True, False]


def test_to_decimal_rounds_half_away_from_zero(spark):
    df = one_col(spark, ["1.005", "-1.005", "46.045", " 12.5 ", ""])
    got = [r[0] for r in df.select(to_decimal("v", 14, 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("46.05"), Decimal("12.50"), None]
    weight = one_col(spark, ["1.6535"]).select(to_decimal("v", 10, 3)).first()[0]
    assert weight == Decimal("1.654")


@pytest.mark.parametrize("bad", ["99.995", "4,5", "$12.99", "heavy", "1e3", "12,50"])
def test_to_decimal_fails_on_bad_or_oversized_text(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(to_decimal("v", 4, 2)).collect()


def test_decimal_validity_flags(spark):
    df = one_col(spark, ["4.50", "99.994", "99.995", "4,5", ".5"])
    assert [r[0] for r in df.select(is_decimal_text("v", 4, 2)).collect()] == [True, True, False, False, False]


def test_parse_dates_padded_or_not(spark):
    df = one_col(spark, ["5/4/2021", "05/04/2021", " 12/31/2025 "])
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [datetime.date(2021, 5, 4), datetime.date(2021, 5, 4), datetime.date(2025, 12, 31)]
    assert one_col(spark, ["5/4/2021"]).select(date_key(parse_date("v"))).first()[0] == 20210504


@pytest.mark.parametrize("bad", ["2/30/2024", "2024-04-05", "13/1/2023", "1/1/21"])
def test_parse_date_fails_on_impossible_or_other_formats(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(parse_date("v")).collect()
    assert one_col(spark, [bad]).select(is_date_text("v")).first()[0] is False


def test_conditional_parse_gives_null_for_blank(spark):
    df = one_col(spark, [None, "", "  ", "6/27/2021"])
    got = [r[0] for r in df.select(parse_if_present("v")).collect()]
    assert got == [None, None, None, datetime.date(2021, 6, 27)]


def test_key_text_null_policies(spark):
    df = spark.createDataFrame(
        [("A", None, None), (None, "A", None), ("A", "", None), (" A ", None, "x")], "a string, b string, c string"
    )
    parts = [("a", "skip"), ("b", "skip"), ("c", "empty")]
    got = [r[0] for r in df.select(key_text(parts)).collect()]
    sep = "\u001e"
    assert got == [f"A{sep}", f"A{sep}", f"A{sep}{sep}", f"A{sep}x"]
    hashes = [r[0] for r in df.select(hash_key(parts)).collect()]
    assert hashes[0] == hashes[1] != hashes[2]
    assert all(len(h) == 32 and h == h.lower() for h in hashes)


def test_hash_key_matches_md5_of_utf8(spark):
    import hashlib

    df = spark.createDataFrame([("Zoë", None)], "a string, b string")
    got = df.select(hash_key([("a", "empty"), ("b", "empty")])).first()[0]
    assert got == hashlib.md5("Zoë\u001e".encode()).hexdigest()


def test_required_mode_fails_on_missing(spark):
    with pytest.raises(Exception):
        one_col(spark, [None]).select(to_int("v", "required")).collect()
    with pytest.raises(Exception):
        one_col(spark, [" "]).select(to_int("v", "strict")).collect()
    assert one_col(spark, [None]).select(to_int("v", "strict")).first()[0] is None
