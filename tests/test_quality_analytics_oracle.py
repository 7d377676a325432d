"""Quality and analytics jobs agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from skyledger.jobs import analytics as aj
from skyledger.jobs import core
from skyledger.jobs import quality as qj
from skyledger.operators import analytics, fact, quality

from .oracle import assert_same_rows, duck

CASES = [
    (core.fact_flights_causes, fact.FACT_FLIGHTS_CAUSES_SQL),
    (qj.flights_quarantine, quality.FLIGHTS_QUARANTINE_SQL),
    (qj.flights_exact_dedup, quality.FLIGHTS_EXACT_DEDUP_SQL),
    (qj.flight_id_conflicts, quality.FLIGHT_ID_CONFLICTS_SQL),
    (qj.unknown_airport_codes, quality.UNKNOWN_AIRPORT_CODES_SQL),
    (qj.airport_code_duplicates, quality.AIRPORT_CODE_DUPLICATES_SQL),
    (qj.departure_time_audit, quality.DEPARTURE_TIME_AUDIT_SQL),
    (qj.carrier_code_variants, quality.CARRIER_CODE_VARIANTS_SQL),
    (qj.fleet_register_audit, quality.FLEET_REGISTER_AUDIT_SQL),
    (aj.monthly_carrier_performance, analytics.MONTHLY_CARRIER_PERFORMANCE_SQL),
    (aj.hourly_departure_profile, analytics.HOURLY_DEPARTURE_PROFILE_SQL),
    (aj.airport_daily_movements, analytics.AIRPORT_DAILY_MOVEMENTS_SQL),
    (aj.rolling_7day_carrier_delay, analytics.ROLLING_7DAY_CARRIER_DELAY_SQL),
    (aj.route_delay_rank, analytics.ROUTE_DELAY_RANK_SQL),
    (aj.carrier_monthly_revenue_share, analytics.CARRIER_MONTHLY_REVENUE_SHARE_SQL),
    (aj.delay_percentiles_by_carrier, analytics.DELAY_PERCENTILES_BY_CARRIER_SQL),
    (aj.undirected_route_pairs, analytics.UNDIRECTED_ROUTE_PAIRS_SQL),
    (aj.airport_connectivity, analytics.AIRPORT_CONNECTIVITY_SQL),
    (aj.fleet_summary, analytics.FLEET_SUMMARY_SQL),
    (aj.carrier_fleet_vs_traffic, analytics.CARRIER_FLEET_VS_TRAFFIC_SQL),
    (aj.cause_minutes_by_carrier, analytics.CAUSE_MINUTES_BY_CARRIER_SQL),
    (aj.cancellation_rate_monthly, analytics.CANCELLATION_RATE_MONTHLY_SQL),
    (aj.route_day_delay_anomalies, analytics.ROUTE_DAY_DELAY_ANOMALIES_SQL),
    (aj.profile_reconciliation, analytics.PROFILE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, folder, job, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_quarantine_partitions_add_up(spark, scratch_dir):
    from skyledger.plans.quarantine import clean_table, quarantine_flights, quarantine_table
    from skyledger.sources.tables import read_table

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    flights = read_table(spark, d, "flights")
    counts = {r[0]: r[1] for r in quarantine_flights(spark, flights, read_table(spark, d, "airports"), scratch_dir).collect()}
    assert counts["accepted"] + counts["quarantined"] == flights.count()
    assert clean_table(spark, scratch_dir).columns == flights.columns
    assert quarantine_table(spark, scratch_dir).count() == counts["quarantined"]
    assert_same_rows(clean_table(spark, scratch_dir), duck(d),
                     f"SELECT * FROM flights EXCEPT ALL SELECT * EXCLUDE (reasons) FROM ({quality.FLIGHTS_QUARANTINE_SQL})")
