"""Tables found by name: defaults, refused NULLs, rebuilds, and the whole warehouse declared."""

import tempfile

import pytest
from starloom.sources.catalog import Declaration, add_rows, declare, declared_columns, replace_rows

CITIES = Declaration("catalog_test.cities", "id bigint, city string, state string, mayor string", ("id", "city", "state"), {"state": "''"})


@pytest.fixture
def cities(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    declare(spark, CITIES, root)
    replace_rows({CITIES.name: spark.createDataFrame([(1, "Oslo", "", None)], CITIES.columns)}, root)
    return root


def _rows(spark):
    return sorted(map(tuple, spark.table(CITIES.name).collect()))


def test_defaults_and_required_columns(spark, cities):
    assert declared_columns(spark, CITIES.name) == [
        ("id", "bigint", True, None), ("city", "string", True, None), ("state", "string", True, "''"), ("mayor", "string", False, None)]
    add_rows(spark.createDataFrame([("Bergen", 2)], "city string, id int"), CITIES.name)
    spark.sql(f"INSERT INTO {CITIES.name} (id, city) VALUES (3, 'Bodø')")
    expected = [(1, "Oslo", "", None), (2, "Bergen", "", None), (3, "Bodø", "", None)]
    assert _rows(spark) == expected
    refused = [
        ([(4, "Moss", None), (5, "Hamar", "x")], "id bigint, city string, state string", "state is required"),
        ([(None, "Moss")], "id bigint, city string", "id is required"),
        ([(4,)], "id bigint", "left out"),
        ([(4, "Moss", 1)], "id bigint, city string, size int", "lacks"),
    ]
    for rows, schema, message in refused:
        with pytest.raises(Exception, match=message):
            add_rows(spark.createDataFrame(rows, schema), CITIES.name)
        assert _rows(spark) == expected


def test_a_rebuild_replaces_the_rows_or_nothing(spark, cities):
    reader = spark.table(CITIES.name)
    declare(spark, CITIES, cities)
    replace_rows({CITIES.name: spark.createDataFrame([(7, "Oslo", "", "Kim")], CITIES.columns)}, cities)
    assert _rows(spark) == [(7, "Oslo", "", "Kim")]
    assert reader.columns == ["id", "city", "state", "mayor"]
    with pytest.raises(Exception, match="city is required"):
        replace_rows({CITIES.name: spark.createDataFrame([(8, None, "", None)], CITIES.columns)}, cities)
    assert _rows(spark) == [(7, "Oslo", "", "Kim")]
    with pytest.raises(ValueError, match="declared otherwise"):
        declare(spark, Declaration(CITIES.name, "id bigint"), cities)
