"""Dashboards of all carriers at once equal those made for one carrier."""

import pytest

from skyledger.jobs import core
from skyledger.operators.dashboards import carrier_dashboards, read_dashboard, write_dashboards
from skyledger.operators.reports import dashboard_figures
from skyledger.operators.totals import flight_totals
from skyledger.session import new_work_dir


def figures(rows, sections):
    return {(r["section"], r["position"]): (r["label"], r["label_to"], pytest.approx(r["value"])) for r in rows if r["section"] in sections}


def test_equal_to_single_reports(spark, odd):
    path = new_work_dir(spark, "t-dashboards")
    totals = flight_totals(core.fact_flights(spark, odd))
    write_dashboards(carrier_dashboards(totals), path)
    sections = {"kpi_scorecard", "delay_distribution", "delay_share", "top_routes"}
    for carrier in ("K7", "NA", None):
        alone = read_dashboard(spark, path, carrier)
        assert "PartitionFilters: [isnotnull(reader" in alone._jdf.queryExecution().executedPlan().toString()
        expected = dashboard_figures(core.carrier_report(spark, odd, carrier)).collect()
        shown = sections | ({"top_carriers", "top_airports"} if carrier is None else set())
        found = alone.collect()
        assert {r["section"] for r in found} == shown
        assert figures(found, shown) == figures(expected, shown)


def test_no_flights(spark, odd):
    rows = carrier_dashboards(flight_totals(core.fact_flights(spark, odd).limit(0))).collect()
    assert sorted((r["label"], r["value"]) for r in rows) == [
        ("mean_delay_min", None), ("total_flights", 0), ("total_passengers", 0), ("total_revenue_usd", 0)]
