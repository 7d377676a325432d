"""Further domain queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from skyledger.jobs import analytics as aj
from skyledger.jobs import feed as fj
from skyledger.operators import analytics, feed

from .oracle import assert_same_rows, duck

CASES = [
    (aj.airport_hourly_delay_profile, analytics.AIRPORT_HOURLY_DELAY_PROFILE_SQL),
    (aj.cause_share_monthly, analytics.CAUSE_SHARE_MONTHLY_SQL),
    (aj.carrier_hub_concentration, analytics.CARRIER_HUB_CONCENTRATION_SQL),
    (fj.status_sequence_audit, feed.STATUS_SEQUENCE_AUDIT_SQL),
    (aj.route_punctuality_trend, analytics.ROUTE_PUNCTUALITY_TREND_SQL),
    (fj.feed_source_latency, feed.FEED_SOURCE_LATENCY_SQL),
    (fj.disruption_by_airport, feed.DISRUPTION_BY_AIRPORT_SQL),
    (fj.carrier_delay_recovery, feed.CARRIER_DELAY_RECOVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, folder, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_results_do_not_depend_on_session_time_zone(spark):
    from skyledger.jobs import core
    from skyledger.operators import fact

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        con = duck(d)
        assert_same_rows(fj.feed_source_latency(spark, d), con, feed.FEED_SOURCE_LATENCY_SQL)
        assert_same_rows(core.fact_flights(spark, d), con, fact.FACT_FLIGHTS_SQL)
        assert_same_rows(aj.rolling_7day_carrier_delay(spark, d), con, analytics.ROLLING_7DAY_CARRIER_DELAY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
