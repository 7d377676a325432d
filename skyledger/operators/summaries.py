"""Carrier, route and departure-airport summaries of the flight fact.

Each summary is a single hash aggregation; Spark computes partial aggregates
on the map side, so a hub or carrier holding a large share of rows costs one
partial row per task, not a skewed reduce.

Two kinds of count coexist: the lenient summaries count rows with a non-NULL
``flight_id`` (a group can have revenue and a count of 0); the strict fact has
no NULL ids, so its count equals its rows. NULL keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fact import FACT_FLIGHTS_SQL, FACT_FLIGHTS_STAGED_SQL

ROUTE_KEYS = ("departure_airport", "arrival_airport", "dep_city", "arr_city")
AIRPORT_KEYS = ("departure_airport", "dep_city", "dep_country")
STAGED_AIRPORT_KEYS = ("departure_airport", "dep_city", "dep_country", "dep_region")


def airline_summary(fact: DataFrame) -> DataFrame:
    """Per carrier: flights with an id, passengers, revenue and mean delay."""
    return fact.groupBy("airline_code").agg(
        F.count("flight_id").alias("total_flights"),
        F.sum("passengers_boarded").cast("bigint").alias("total_passengers"),
        F.sum("ticket_revenue_usd").alias("total_revenue_usd"),
        F.avg("delay_minutes").alias("avg_delay_min"),
    )


def airline_summary_staged(fact: DataFrame, duration_col: str = "flight_duration_min") -> DataFrame:
    """Strict per-carrier totals, adding mean block time."""
    return fact.groupBy("airline_code").agg(
        F.count("flight_id").alias("total_flights"),
        F.sum("passengers_boarded").cast("bigint").alias("total_passengers"),
        F.sum("ticket_revenue_usd").alias("total_revenue_usd"),
        F.avg("delay_minutes").alias("avg_delay_min"),
        F.avg(duration_col).alias("avg_duration_min"),
    )


def route_summary(fact: DataFrame) -> DataFrame:
    """Per directed route (codes and cities): flights with an id, mean distance, mean revenue."""
    return fact.groupBy(*ROUTE_KEYS).agg(
        F.count("flight_id").alias("flight_count"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg("ticket_revenue_usd").alias("avg_revenue_usd"),
    )


def route_summary_staged(fact: DataFrame) -> DataFrame:
    """Strict per-route totals, adding mean delay."""
    return fact.groupBy(*ROUTE_KEYS).agg(
        F.count("flight_id").alias("flight_count"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg("ticket_revenue_usd").alias("avg_revenue_usd"),
        F.avg("delay_minutes").alias("avg_delay_min"),
    )


def airport_summary(fact: DataFrame) -> DataFrame:
    """Per departure airport: departures with an id and passengers departed."""
    return fact.groupBy(*AIRPORT_KEYS).agg(
        F.count("flight_id").alias("departures"),
        F.sum("passengers_boarded").cast("bigint").alias("total_passengers_departed"),
    )


def airport_summary_staged(fact: DataFrame) -> DataFrame:
    """Strict per-departure-airport totals keyed also by region, adding mean delay."""
    return fact.groupBy(*STAGED_AIRPORT_KEYS).agg(
        F.count("flight_id").alias("departures"),
        F.sum("passengers_boarded").cast("bigint").alias("total_passengers_departed"),
        F.avg("delay_minutes").alias("avg_departure_delay"),
    )


# Reference SQL (DuckDB dialect) for the six summaries, over the reference
# fact queries of ``fact.py``.

AIRLINE_SUMMARY_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT airline_code, count(flight_id) AS total_flights,
       CAST(sum(passengers_boarded) AS BIGINT) AS total_passengers,
       sum(ticket_revenue_usd) AS total_revenue_usd, avg(delay_minutes) AS avg_delay_min
FROM fact GROUP BY airline_code
"""

AIRLINE_SUMMARY_STAGED_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_STAGED_SQL})
SELECT airline_code, count(flight_id) AS total_flights,
       CAST(sum(passengers_boarded) AS BIGINT) AS total_passengers,
       sum(ticket_revenue_usd) AS total_revenue_usd, avg(delay_minutes) AS avg_delay_min,
       avg(flight_duration_min) AS avg_duration_min
FROM fact GROUP BY airline_code
"""

ROUTE_SUMMARY_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT departure_airport, arrival_airport, dep_city, arr_city, count(flight_id) AS flight_count,
       avg(distance_km) AS avg_distance_km, avg(ticket_revenue_usd) AS avg_revenue_usd
FROM fact GROUP BY departure_airport, arrival_airport, dep_city, arr_city
"""

ROUTE_SUMMARY_STAGED_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_STAGED_SQL})
SELECT departure_airport, arrival_airport, dep_city, arr_city, count(flight_id) AS flight_count,
       avg(distance_km) AS avg_distance_km, avg(ticket_revenue_usd) AS avg_revenue_usd,
       avg(delay_minutes) AS avg_delay_min
FROM fact GROUP BY departure_airport, arrival_airport, dep_city, arr_city
"""

AIRPORT_SUMMARY_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT departure_airport, dep_city, dep_country, count(flight_id) AS departures,
       CAST(sum(passengers_boarded) AS BIGINT) AS total_passengers_departed
FROM fact GROUP BY departure_airport, dep_city, dep_country
"""

AIRPORT_SUMMARY_STAGED_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_STAGED_SQL})
SELECT departure_airport, dep_city, dep_country, dep_region, count(flight_id) AS departures,
       CAST(sum(passengers_boarded) AS BIGINT) AS total_passengers_departed,
       avg(delay_minutes) AS avg_departure_delay
FROM fact GROUP BY departure_airport, dep_city, dep_country, dep_region
"""
