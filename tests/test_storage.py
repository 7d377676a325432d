"""CSV export round trip and the month-partitioned fact."""

from __future__ import annotations

import os

import pytest

from skyledger.jobs import loads
from skyledger.operators import fact

from .oracle import assert_same_rows, duck


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_export_roundtrip_keeps_values(spark, name):
    d = data(name)
    # An empty string reads back as NULL; nothing else may change.
    sql = f"""SELECT * REPLACE (
        nullif(airline_code, '') AS airline_code, nullif(departure_airport, '') AS departure_airport,
        nullif(arrival_airport, '') AS arrival_airport, nullif(dep_city, '') AS dep_city,
        nullif(dep_country, '') AS dep_country, nullif(arr_city, '') AS arr_city,
        nullif(arr_country, '') AS arr_country) FROM ({fact.FACT_FLIGHTS_SQL})"""
    assert_same_rows(loads.export_roundtrip(spark, d), duck(d), sql)


def test_export_keeps_na_code_and_spaces(spark, scratch_dir):
    from skyledger.sources.io import export_csv, read_export

    # Made-up rows with quotes, commas, edge spaces and the carrier code NA.
    rows = [("NA", ' a "quoted", text ', None), (" UA", "", "x")]
    df = spark.createDataFrame(rows, "code string, note string, other string")
    path = os.path.join(scratch_dir, "e.csv")
    export_csv(df, path)
    back = sorted(map(tuple, read_export(spark, path, "code string, note string, other string").collect()), key=str)
    assert back == sorted([("NA", ' a "quoted", text ', None), (" UA", None, "x")], key=str)


def test_missing_export_is_an_error(spark, scratch_dir):
    from skyledger.sources.io import read_export

    with pytest.raises(FileNotFoundError):
        read_export(spark, os.path.join(scratch_dir, "nothing.csv"), "a int")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_one_month_read_prunes_to_that_month(spark, name):
    d = data(name)
    got = loads.fact_month_partitions(spark, d)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "flight_month" in plan
    sql = f"SELECT * FROM ({fact.FACT_FLIGHTS_SQL}) WHERE flight_year = 2025 AND flight_month = 3"
    assert_same_rows(got, duck(d), sql)
