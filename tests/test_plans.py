"""Physical plans: pruning and pushdown reach the scan, no shuffle where none is needed."""

from __future__ import annotations

import os
import re

from skyledger.jobs import analytics as aj
from skyledger.jobs import core


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def flights_read_schema(plan: str) -> str:
    scans = re.findall(r"FileScan parquet \[[^\]]*\].*?ReadSchema: (struct<[^>]*>)", plan)
    wide = [s for s in scans if "airline_code" in s or "departure_airport" in s]
    return " ".join(wide)


def test_summary_reads_only_needed_columns(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(core.airline_summary(spark, data("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    schema = flights_read_schema(plan)
    assert "ticket_revenue_usd" in schema
    assert "scheduled_departure" not in schema and "flight_duration_min" not in schema


def test_carrier_filter_is_pushed_into_the_scan(spark):
    plan = plan_of(core.kpi_scorecard(spark, data("sf0.001"), "NA"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(airline_code,NA\)", plan)


def test_top_k_plans_as_take_ordered(spark):
    plan = plan_of(core.top_routes(spark, data("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_windows_run_on_aggregates(spark):
    plan = plan_of(aj.rolling_7day_carrier_delay(spark, data("sf0.001")))
    window_at = plan.find("Window [")
    agg_at = plan.find("HashAggregate", window_at)
    assert window_at >= 0 and agg_at > window_at
