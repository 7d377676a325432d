"""Fact, summary and report jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from skyledger.jobs import core
from skyledger.operators import fact, reports, summaries

from .oracle import assert_same_rows, duck

CASES = [
    (core.fact_flights, fact.FACT_FLIGHTS_SQL, False),
    (core.fact_flights_staged, fact.FACT_FLIGHTS_STAGED_SQL, False),
    (core.airline_summary, summaries.AIRLINE_SUMMARY_SQL, False),
    (core.airline_summary_staged, summaries.AIRLINE_SUMMARY_STAGED_SQL, False),
    (core.route_summary, summaries.ROUTE_SUMMARY_SQL, False),
    (core.route_summary_staged, summaries.ROUTE_SUMMARY_STAGED_SQL, False),
    (core.airport_summary, summaries.AIRPORT_SUMMARY_SQL, False),
    (core.airport_summary_staged, summaries.AIRPORT_SUMMARY_STAGED_SQL, False),
    (core.distinct_carriers, reports.DISTINCT_CARRIERS_SQL, True),
    (core.kpi_scorecard, reports.KPI_SCORECARD_SQL, True),
    (core.delay_distribution, reports.DELAY_DISTRIBUTION_SQL, True),
    (core.delay_share, reports.DELAY_SHARE_SQL, True),
    (core.top_carriers, reports.TOP_CARRIERS_SQL, True),
    (core.top_airports, reports.TOP_AIRPORTS_SQL, True),
    (core.routes_touching_carrier, reports.ROUTES_TOUCHING_CARRIER_SQL, False),
    (core.top_routes, reports.TOP_ROUTES_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, folder, job, sql, ordered):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)
