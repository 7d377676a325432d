"""Carrier-parameter variants and the column profile against DuckDB."""

from __future__ import annotations

import os

import pytest

from skyledger.jobs import core, quality as qj
from skyledger.operators import fact as fact_ops
from skyledger.operators import summaries

from .oracle import assert_same_rows, duck


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _lit(code):
    return "'" + code.replace("'", "''") + "'"


CARRIERS = ["NA", " B2", "b2", "ZZ", "K7"]


@pytest.mark.parametrize("carrier", CARRIERS)
def test_carrier_filtered_reports(spark, carrier):
    d = data("odd")
    con = duck(d)
    fact_sql = f"SELECT * FROM ({fact_ops.FACT_FLIGHTS_SQL}) WHERE airline_code = {_lit(carrier)}"
    assert_same_rows(core.kpi_scorecard(spark, d, carrier), con, f"""
        SELECT count(*) AS total_flights, coalesce(sum(ticket_revenue_usd), 0.0) AS total_revenue_usd,
               CAST(coalesce(sum(passengers_boarded), 0) AS BIGINT) AS total_passengers,
               avg(delay_minutes) AS mean_delay_min FROM ({fact_sql})""")
    assert_same_rows(core.delay_distribution(spark, d, carrier), con, f"""
        SELECT delay_category AS delay_tier, count(*) AS flight_records FROM ({fact_sql})
        GROUP BY 1 ORDER BY flight_records DESC, delay_tier""", ordered=True)
    touching = f"""
        WITH r AS ({summaries.ROUTE_SUMMARY_SQL}), f AS ({fact_sql})
        SELECT * FROM r
        WHERE EXISTS (SELECT 1 FROM f WHERE f.departure_airport IS NOT DISTINCT FROM r.departure_airport)
           OR EXISTS (SELECT 1 FROM f WHERE f.arrival_airport IS NOT DISTINCT FROM r.arrival_airport)"""
    assert_same_rows(core.routes_touching_carrier(spark, d, carrier), con, touching)
    assert_same_rows(core.top_routes(spark, d, carrier), con, f"""
        SELECT CAST(row_number() OVER (ORDER BY flight_count DESC NULLS LAST, departure_airport ASC NULLS LAST,
                   arrival_airport ASC NULLS LAST, dep_city ASC NULLS LAST, arr_city ASC NULLS LAST) AS INTEGER) AS rank,
               * FROM ({touching}) ORDER BY rank LIMIT 10""", ordered=True)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_column_profile_matches_exact_counts(spark, name):
    d = data(name)
    con = duck(d)
    got = {(r[0], r[1]): tuple(r[2:]) for r in qj.column_null_profile(spark, d).collect()}
    for table in ("flights", "flight_causes", "airports", "aircraft", "flight_updates"):
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        for c in cols:
            want = con.execute(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM {table}'
            ).fetchall()[0]
            assert got[(table, c)] == tuple(want), (table, c)
    assert len(got) == sum(len(con.execute(f"DESCRIBE {t}").fetchall())
                           for t in ("flights", "flight_causes", "airports", "aircraft", "flight_updates"))


def test_carrier_report_sections(spark):
    d = data("odd")
    rows = core.carrier_report(spark, d, "NA").collect()
    sections = {r["section"] for r in rows}
    assert sections == {"distinct_carriers", "kpi_scorecard", "delay_share", "top_carriers", "top_airports", "top_routes"}
    kpis = {r["metric"]: r["value"] for r in rows if r["section"] == "kpi_scorecard"}
    want = duck(d).execute(
        f"SELECT count(*) FROM ({fact_ops.FACT_FLIGHTS_SQL}) WHERE airline_code = 'NA'").fetchall()[0][0]
    assert kpis["total_flights"] == want
    shares = [r["value"] for r in rows if r["section"] == "delay_share" and r["metric"] == "share"]
    assert sum(shares) == pytest.approx(1.0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_column_profile_matches_reference_sql(spark, name):
    from skyledger.operators import quality

    d = data(name)
    assert_same_rows(qj.column_null_profile(spark, d), duck(d), quality.COLUMN_NULL_PROFILE_SQL)
