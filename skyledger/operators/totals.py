"""Sums of the flight fact by carrier, route and delay class, from which all reports follow.

The table has one row per carrier, route and delay class, however many flights there
are. Its measures only add up, so the totals of several batches of flights are simply put
together, and a report or summary never needs the flights again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .summaries import AIRPORT_KEYS, ROUTE_KEYS

TOTAL_KEYS = (
    "airline_code", "departure_airport", "arrival_airport", "dep_city", "dep_country", "arr_city", "delay_category",
)
_SUMMED = ("passengers_boarded", "ticket_revenue_usd", "delay_minutes", "distance_km")


def flight_totals(fact: DataFrame, by_month: bool = False) -> DataFrame:
    """Totals of the lenient fact: rows, rows with an id, and sum and count of each measure; ``by_month`` keeps months apart."""
    return fact.groupBy(*TOTAL_KEYS, *(("flight_year", "flight_month") if by_month else ())).agg(
        F.count("*").alias("records"),
        F.count("flight_id").alias("flights"),
        *(F.sum(c).alias(c) for c in _SUMMED),
        *(F.count(c).alias(f"{c}_rows") for c in _SUMMED),
    )


def _mean(measure: str):
    return F.try_divide(F.sum(measure), F.sum(f"{measure}_rows"))


def airline_summary(totals: DataFrame) -> DataFrame:
    """The carrier summary of the flights behind ``totals``."""
    return totals.groupBy("airline_code").agg(
        F.sum("flights").alias("total_flights"),
        F.sum("passengers_boarded").alias("total_passengers"),
        F.sum("ticket_revenue_usd").alias("total_revenue_usd"),
        _mean("delay_minutes").alias("avg_delay_min"),
    )


def route_summary(totals: DataFrame) -> DataFrame:
    """The route summary of the flights behind ``totals``."""
    return totals.groupBy(*ROUTE_KEYS).agg(
        F.sum("flights").alias("flight_count"),
        _mean("distance_km").alias("avg_distance_km"),
        _mean("ticket_revenue_usd").alias("avg_revenue_usd"),
    )


def airport_summary(totals: DataFrame) -> DataFrame:
    """The departure airport summary of the flights behind ``totals``."""
    return totals.groupBy(*AIRPORT_KEYS).agg(
        F.sum("flights").alias("departures"), F.sum("passengers_boarded").alias("total_passengers_departed")
    )


def headline_figures() -> list[Column]:
    """Flights, revenue, passengers and mean delay, as aggregates over totals."""
    return [
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_flights"),
        F.coalesce(F.sum("ticket_revenue_usd"), F.lit(0.0)).alias("total_revenue_usd"),
        F.coalesce(F.sum("passengers_boarded"), F.lit(0)).alias("total_passengers"),
        _mean("delay_minutes").alias("mean_delay_min"),
    ]


def kpi_scorecard(totals: DataFrame) -> DataFrame:
    """Headline figures of the flights behind ``totals``, as one row."""
    return totals.agg(*headline_figures())


def delay_share(totals: DataFrame) -> DataFrame:
    """Flight records per delay class and their share, largest first, ties by class name."""
    classes = totals.groupBy(F.col("delay_category").alias("delay_tier")).agg(F.sum("records").alias("flight_records"))
    everything = classes.agg(F.sum("flight_records")).scalar()
    return classes.withColumn("share", F.col("flight_records") / everything).orderBy(F.desc("flight_records"), "delay_tier")
