"""Text and clock times survive CSV; strict patterns allow nothing around a time; shares survive empty months."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.casts import strict_date, strict_timestamp
from skyledger.functions.measures import total_delay
from skyledger.operators.analytics import carrier_monthly_revenue_share
from skyledger.sources.io import export_csv, read_export, scan_csv


def test_line_breaks_survive_export(spark, scratch_dir):
    texts = ["a\nb", "a\rb", 'x\r\n"y",z', " pad ", "NA", None]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, note string")
    export_csv(table, f"{scratch_dir}/export")
    back = read_export(spark, f"{scratch_dir}/export", "id int, note string")
    assert {r["id"]: r["note"] for r in back.collect()} == dict(enumerate(texts))


def test_inferred_times_keep_their_clock_time(spark, scratch_dir):
    """02:30 doesn't exist in New York on the day the clocks change."""
    spark.createDataFrame([("2025-03-09 02:30:00",)], "t string").write.option("header", "true").csv(f"{scratch_dir}/in")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert scan_csv(spark, f"{scratch_dir}/in").first()["t"] == datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_patterns_reject_a_trailing_line_break(spark):
    row = spark.createDataFrame([("2025-03-05 08:05:00\n", "2025-03-05\n")], "t string, d string")
    assert row.select(strict_timestamp(F.col("t"), T.StringType()), strict_date(F.col("d"))).first() == (None, None)


def test_huge_delay_sum_counts_as_junk(spark):
    row = spark.createDataFrame([(2**31 - 1, 5)], "a int, b int")
    assert row.select(total_delay([(F.col("a"), T.IntegerType()), (F.col("b"), T.IntegerType())])).first()[0] == 0


def test_month_without_revenue_has_no_share(spark):
    columns = "flight_year int, flight_month int, airline_code string, ticket_revenue_usd double, dep_timestamp timestamp_ntz"
    fact = spark.createDataFrame([(2025, 1, "AA", 0.0, datetime(2025, 1, 1))], columns)
    assert [r["share"] for r in carrier_monthly_revenue_share(fact).collect()] == [None]
