"""Fleet, yield and status-history jobs against DuckDB."""

import os

import duckdb
import pytest

from skyledger.jobs import fleet as jobs
from skyledger.operators import connections, fleet, movements, notice


def rounded(rows):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.aircraft_utilisation, fleet.AIRCRAFT_UTILISATION_SQL),
        (jobs.route_yield, fleet.ROUTE_YIELD_SQL),
        (jobs.flight_status_history, fleet.FLIGHT_STATUS_HISTORY_SQL),
        (jobs.route_turnaround_gaps, movements.ROUTE_TURNAROUND_GAPS_SQL),
        (jobs.knock_on_delay, movements.KNOCK_ON_DELAY_SQL),
        (jobs.stand_occupancy_peak, movements.STAND_OCCUPANCY_PEAK_SQL),
        (jobs.aircraft_type_performance, movements.AIRCRAFT_TYPE_PERFORMANCE_SQL),
        (jobs.one_stop_markets, connections.ONE_STOP_MARKETS_SQL),
        (jobs.next_flight_after_cancellation, connections.NEXT_FLIGHT_AFTER_CANCELLATION_SQL),
        (jobs.hub_delay_spread, connections.HUB_DELAY_SPREAD_SQL),
        (jobs.delay_notice_by_carrier, notice.DELAY_NOTICE_BY_CARRIER_SQL),
    ],
)
def test_equals_duckdb(spark, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    con = duckdb.connect()
    for table in ("aircraft", "aircraft_legs", "flights", "flight_updates"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    found = job(spark, folder)
    expected = con.execute(sql)
    assert found.columns == [c[0] for c in expected.description]
    assert rounded(map(tuple, found.collect())) == rounded(expected.fetchall())


def test_arrival_never_meets_its_own_departure(spark):
    # Made-up legs: the first returns to where it left and its clock ran backwards.
    legs = spark.createDataFrame(
        [(1, "QQ", 7, "AAA", "AAA", 600, 540), (2, "QQ", 7, "AAA", "BBB", 660, 700), (3, "QQ", 7, "BBB", "AAA", 700, 800)],
        "leg_id long, airline_code string, flight_number long, departure_airport string, arrival_airport string, off int, on int",
    ).selectExpr(
        "*", *(f"timestamp_ntz'2025-07-01' + make_dt_interval(0, 0, {c}) AS {c}_block" for c in ("off", "on"))
    )
    found = {r["airport"]: (r["turnarounds"], r["shortest_min"]) for r in movements.route_turnaround_gaps(legs).collect()}
    assert found == {"AAA": (1, 120.0), "BBB": (1, 0.0)}


def test_one_stop_markets_of_a_busy_hub(spark):
    # Made-up legs: a hub with arrivals and departures at all minutes of two days, and changes just outside the limits.
    minutes = spark.range(2 * 1440).selectExpr("id", "timestamp_ntz'2025-07-01' + make_dt_interval(0, 0, int(id)) AS t")
    hour = "make_dt_interval(0, 1)"
    legs = minutes.selectExpr("id AS leg_id", "concat('A', id % 3) AS departure_airport", "'HUB' AS arrival_airport", f"t - {hour} * (1 + id % 2) AS scheduled_off", "t AS scheduled_on")
    legs = legs.unionAll(minutes.selectExpr("id + 10000", "'HUB'", "concat('A', id % 5)", "t", f"t + {hour} * (1 + id % 3)"))
    edge = "timestamp_ntz'2025-08-01 12:00:00'"
    legs = legs.unionAll(spark.sql(f"""
        VALUES (20000L, 'B', 'C', {edge} - {hour}, {edge}),
               (20001L, 'C', 'D', {edge} + make_dt_interval(0, 0, 45), {edge} + make_dt_interval(0, 2)),
               (20002L, 'C', 'E', {edge} + make_dt_interval(0, 0, 180, 0.5), {edge} + make_dt_interval(0, 4)),
               (20003L, 'C', 'F', {edge} + make_dt_interval(0, 0, 44, 59.5), {edge} + make_dt_interval(0, 4))"""))
    found = connections.one_stop_markets(legs)
    # Legs are never paired by a join: the only one adds the direct legs.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    con = duckdb.connect()
    aircraft_legs = legs.toPandas()
    con.register("aircraft_legs", aircraft_legs)
    assert rounded(map(tuple, found.collect())) == rounded(con.execute(connections.ONE_STOP_MARKETS_SQL).fetchall())


def test_exact_median_of_even_odd_and_distant_values(spark):
    values = {"a": [1.5], "b": [1.0, 9.5], "c": [0.25, 0.5, 0.75, 100.0], "d": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    found = {r["k"]: r["median"] for r in notice.exact_median(rows, "k", "v").collect()}
    assert found == {"a": 1.5, "b": 5.25, "c": 0.625}
