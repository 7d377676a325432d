"""Airframe use from the movement log, route yield, and the dated history of flight statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .feed import normalized_status


def _hours(end: str, start: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 3600


def aircraft_utilisation(aircraft: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs, block hours and flying days of every airframe in the register or the movement log.

    Copies of a leg count once. Hours and days come from legs whose arrival is known to
    lie after their departure; an airframe without any has 0 and no hours per day.
    """
    legs = legs.dropDuplicates(["leg_id"]).where("registration IS NOT NULL")
    timed = F.col("on_block") > F.col("off_block")
    flown = legs.groupBy("registration").agg(
        F.count("*").alias("legs"),
        F.sum(F.when(timed, _hours("on_block", "off_block"))).alias("block_hours"),
        F.countDistinct(F.when(timed, F.to_date("off_block"))).alias("flying_days"),
    )
    register = aircraft.select("registration").where("registration IS NOT NULL").distinct().withColumn("in_register", F.lit(True))
    both = register.join(flown, "registration", "full")
    return both.select(
        "registration",
        F.coalesce("in_register", F.lit(False)).alias("in_register"),
        F.coalesce("legs", F.lit(0)).alias("legs"),
        F.coalesce("block_hours", F.lit(0.0)).alias("block_hours"),
        F.coalesce("flying_days", F.lit(0)).alias("flying_days"),
        F.try_divide("block_hours", "flying_days").alias("hours_per_day"),
    )


def route_yield(flights: DataFrame) -> DataFrame:
    """Ticket revenue per passenger-kilometre of each carrier's directed routes, from recorded values only."""
    known = F.col("ticket_revenue_usd").isNotNull() & ~F.isnan("ticket_revenue_usd") & ~F.isnan("distance_km")
    kept = flights.where(
        known & F.expr("airline_code IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL")
        & (F.col("passengers_boarded") > 0) & (F.col("distance_km") > 0)
    )
    totals = kept.groupBy("airline_code", "departure_airport", "arrival_airport").agg(
        F.count("*").alias("flights"),
        F.sum("ticket_revenue_usd").alias("revenue_usd"),
        F.sum(F.col("passengers_boarded") * F.col("distance_km")).alias("passenger_km"),
    )
    return totals.withColumn("yield_usd", F.col("revenue_usd") / F.col("passenger_km"))


def flight_status_history(updates: DataFrame) -> DataFrame:
    """Periods in which a flight held a status: flight_id, valid_from, valid_to (NULL: still open) and status.

    Of messages with the same event time the last one counts; messages without status
    or event time are left out. A flight's few messages are put in order by a window.
    """
    messages = updates.dropDuplicates(["update_id"]).where("status IS NOT NULL AND event_time IS NOT NULL")
    moments = messages.groupBy("flight_id", "event_time").agg(
        F.max_by(normalized_status(F.col("status")), F.struct("received_at", "update_id")).alias("status")
    )
    in_order = Window.partitionBy("flight_id").orderBy("event_time")
    changes = moments.withColumn("before", F.lag("status").over(in_order)).where("before IS NULL OR before <> status")
    return changes.select(
        "flight_id", F.col("event_time").alias("valid_from"), F.lead("event_time").over(in_order).alias("valid_to"), "status"
    )


# Reference SQL (DuckDB dialect).
AIRCRAFT_UTILISATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM aircraft_legs WHERE registration IS NOT NULL),
f AS (SELECT registration, count(*) AS legs,
             sum(epoch(on_block - off_block) / 3600) FILTER (WHERE on_block > off_block) AS h,
             count(DISTINCT CAST(off_block AS DATE)) FILTER (WHERE on_block > off_block) AS d FROM l GROUP BY 1),
r AS (SELECT DISTINCT registration FROM aircraft)
SELECT coalesce(r.registration, f.registration) AS registration, r.registration IS NOT NULL AS in_register,
       coalesce(legs, 0) AS legs, coalesce(h, 0.0) AS block_hours, coalesce(d, 0) AS flying_days,
       h / nullif(d, 0) AS hours_per_day
FROM r FULL JOIN f ON r.registration = f.registration
"""

ROUTE_YIELD_SQL = """
SELECT airline_code, departure_airport, arrival_airport, count(*) AS flights, sum(ticket_revenue_usd) AS revenue_usd,
       sum(passengers_boarded * distance_km) AS passenger_km,
       sum(ticket_revenue_usd) / sum(passengers_boarded * distance_km) AS yield_usd
FROM flights
WHERE airline_code IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
  AND ticket_revenue_usd IS NOT NULL AND NOT isnan(ticket_revenue_usd)
  AND passengers_boarded > 0 AND distance_km > 0 AND NOT isnan(distance_km)
GROUP BY ALL
"""

FLIGHT_STATUS_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM flight_updates WHERE status IS NOT NULL AND event_time IS NOT NULL),
t AS (SELECT flight_id, event_time, lower(trim(status)) AS status FROM m
      QUALIFY row_number() OVER (PARTITION BY flight_id, event_time ORDER BY received_at DESC, update_id DESC) = 1),
c AS (SELECT * FROM t QUALIFY lag(status) OVER (PARTITION BY flight_id ORDER BY event_time) IS DISTINCT FROM status)
SELECT flight_id, event_time AS valid_from, lead(event_time) OVER (PARTITION BY flight_id ORDER BY event_time) AS valid_to, status
FROM c
"""
