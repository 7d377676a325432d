"""Scalar casts, time parsing and delay classes on hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.casts import lenient_timestamp, safe_double, safe_int, strict_timestamp
from skyledger.functions.classify import delay_category_lenient, delay_category_strict, revenue_tier


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_safe_int_rounds_by_input_type(spark):
    doubles = one_column(spark, [12.5, 13.5, 12.7, -0.4, float("nan"), 3e10, None], "double")
    got = [r[0] for r in doubles.select(safe_int(F.col("v"), T.DoubleType())).collect()]
    assert got == [12, 14, 13, 0, None, None, None]
    texts = one_column(spark, ["12.0", "12.5", "1e2", "x", "3000000000", " 7 ", "n/a", "1e1", None], "string")
    got = [r[0] for r in texts.select(safe_int(F.col("v"), T.StringType())).collect()]
    assert got == [12, 13, 100, None, None, 7, None, 10, None]


def test_safe_double_and_dates(spark):
    texts = one_column(spark, [" 7 ", "x", "2.5"], "string")
    assert [r[0] for r in texts.select(safe_double(F.col("v"), T.StringType())).collect()] == [7.0, None, 2.5]
    dates = spark.createDataFrame([(dt.date(2024, 1, 1),)], "v date")
    assert dates.select(safe_int(F.col("v"), T.DateType())).first()[0] is None


LENIENT_CASES = [
    ("2025-03-05 08:05:00", dt.datetime(2025, 3, 5, 8, 5)),
    ("  2025-03-05 08:05:00 ", dt.datetime(2025, 3, 5, 8, 5)),
    ("2025-3-5 8:05:00", dt.datetime(2025, 3, 5, 8, 5)),
    ("2025/03/05 08:05", dt.datetime(2025, 3, 5, 8, 5)),
    ("2025-03-05T08:05:00Z", dt.datetime(2025, 3, 5, 8, 5)),
    ("2025-03-05T08:05:00+02:00", dt.datetime(2025, 3, 5, 8, 5)),
    ("2025-03-05T08:05:00-03:00", dt.datetime(2025, 3, 5, 8, 5)),
    ("2025-03-05 08:05+0200", dt.datetime(2025, 3, 5, 8, 5)),
    ("2025-03-05", dt.datetime(2025, 3, 5)),
    ("2025-02-30", None),
    ("2025-02-30 10:00:00", None),
    ("2025-03-05 24:00:00", None),
    ("2024-03", None),
    ("1530", None),
    ("unknown", None),
    ("TBD", None),
    ("", None),
    ("--:--", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", LENIENT_CASES)
def test_lenient_timestamp(spark, text, want):
    df = one_column(spark, [text], "string")
    assert df.select(lenient_timestamp(F.col("v"), T.StringType())).first()[0] == want


def test_lenient_timestamp_never_reads_numbers(spark):
    df = one_column(spark, [1530, 905], "int")
    assert [r[0] for r in df.select(lenient_timestamp(F.col("v"), T.IntegerType())).collect()] == [None, None]


@pytest.mark.parametrize(
    "text,want",
    [
        ("2025-03-05 08:05:00", dt.datetime(2025, 3, 5, 8, 5)),
        ("2025-3-5 08:05:00", None),
        (" 2025-03-05 08:05:00", None),
        ("2025-03-05", None),
        ("2025-03-05T08:05:00", None),
        ("2025-02-30 08:05:00", None),
    ],
)
def test_strict_timestamp(spark, text, want):
    df = one_column(spark, [text], "string")
    assert df.select(strict_timestamp(F.col("v"), T.StringType())).first()[0] == want


def test_delay_classes_differ_only_below_and_at_zero(spark):
    df = one_column(spark, [-5.0, 0.0, 0.4, 30.0, 31.0, 120.0, 121.0], "double")
    got = df.select(delay_category_lenient(F.col("v")), delay_category_strict(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [
        ("On-Time", "Minor Delay"), ("On-Time", "On-Time"), ("Minor Delay", "Minor Delay"),
        ("Minor Delay", "Minor Delay"), ("Moderate Delay", "Moderate Delay"),
        ("Moderate Delay", "Moderate Delay"), ("Severe Delay", "Severe Delay"),
    ]


def test_revenue_tier_edges(spark):
    df = one_column(spark, [None, 0.0, 99.0, 100.0, 149.0, 150.0], "double")
    got = [r[0] for r in df.select(revenue_tier(F.col("v"), F.lit(100.0))).collect()]
    assert got == ["LOW", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH"]
    zero = [r[0] for r in df.select(revenue_tier(F.col("v"), F.lit(0.0))).collect()]
    assert zero == ["LOW", "HIGH", "HIGH", "HIGH", "HIGH", "HIGH"]


def test_parsing_ignores_session_time_zone(spark):
    # 02:30 on 2025-03-09 does not exist in New York; a zone-less time must keep it.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_column(spark, ["2025-03-09 02:30:00", "2025-03-09T02:30:00+0200"], "string")
        got = df.select(lenient_timestamp(F.col("v"), T.StringType()), strict_timestamp(F.col("v"), T.StringType())).collect()
        assert [tuple(r) for r in got] == [
            (dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 2, 30)),
            (dt.datetime(2025, 3, 9, 2, 30), None),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_strict_date(spark):
    from skyledger.functions.casts import strict_date

    df = one_column(spark, ["2025-03-05", "2025-3-5", "2025-02-30", " 2025-03-05", None], "string")
    assert [r[0] for r in df.select(strict_date(F.col("v"))).collect()] == [dt.date(2025, 3, 5), None, None, None, None]
