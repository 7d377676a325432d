"""Report queries over the published fact and summaries (the dashboard's data).

A carrier choice filters the fact by exact code; ``None`` stands for "all
carriers" and keeps every row, NULL codes included. Top-k lists ignore the
carrier choice except for routes, which are first narrowed by
``routes_touching_carrier``. Ties are broken by the group keys ascending,
NULLs last, so every list is deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.classify import DELAY_CLASSES
from . import totals as totals_of
from .fact import FACT_FLIGHTS_SQL
from .summaries import AIRLINE_SUMMARY_SQL, AIRPORT_KEYS, AIRPORT_SUMMARY_SQL, ROUTE_KEYS, ROUTE_SUMMARY_SQL

TOP_K = 10


def filter_carrier(fact: DataFrame, carrier: str | None = None) -> DataFrame:
    """Rows of one carrier by exact code; None keeps everything."""
    if carrier is None:
        return fact
    return fact.where(F.col("airline_code") == F.lit(carrier))


def distinct_carriers(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL carrier codes, ascending in binary order."""
    return (
        fact.select("airline_code")
        .where(F.col("airline_code").isNotNull())
        .distinct()
        .orderBy("airline_code")
    )


def kpi_scorecard(fact: DataFrame, carrier: str | None = None) -> DataFrame:
    """One row: flight records, revenue, passengers (0 when empty) and mean delay (NULL when empty)."""
    rows = filter_carrier(fact, carrier)
    return rows.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.coalesce(F.sum("ticket_revenue_usd"), F.lit(0.0)).alias("total_revenue_usd"),
        F.coalesce(F.sum("passengers_boarded"), F.lit(0)).cast("bigint").alias("total_passengers"),
        F.avg("delay_minutes").alias("mean_delay_min"),
    )


def delay_distribution(fact: DataFrame, carrier: str | None = None) -> DataFrame:
    """Flight records per delay class present, largest first, ties by class name."""
    rows = filter_carrier(fact, carrier)
    return (
        rows.groupBy(F.col("delay_category").alias("delay_tier"))
        .agg(F.count(F.lit(1)).alias("flight_records"))
        .orderBy(F.desc("flight_records"), F.asc("delay_tier"))
    )


def delay_share(fact: DataFrame, carrier: str | None = None) -> DataFrame:
    """delay_distribution with each class's fraction of the returned records.

    The total comes from a scalar subquery over the (at most four-row)
    distribution, so no window gathers rows into one partition.
    """
    dist = delay_distribution(fact, carrier)
    total = dist.agg(F.sum("flight_records")).scalar()
    return dist.select("delay_tier", "flight_records", (F.col("flight_records") / total).alias("share"))


def _ranked_top(df: DataFrame, order: list[Column], columns: list[str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject); the window
    then numbers at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_carriers(airlines: DataFrame, k: int = TOP_K) -> DataFrame:
    """Carriers with the highest total revenue, with their mean delay."""
    order = [F.desc_nulls_last("total_revenue_usd"), F.asc_nulls_last("airline_code")]
    return _ranked_top(airlines, order, ["airline_code", "total_revenue_usd", "avg_delay_min"], k)


def top_airports(airports: DataFrame, k: int = TOP_K) -> DataFrame:
    """Departure airports with the most departures."""
    order = [F.desc_nulls_last("departures")] + [F.asc_nulls_last(c) for c in AIRPORT_KEYS]
    cols = [*AIRPORT_KEYS, "departures", "total_passengers_departed"]
    return _ranked_top(airports, order, cols, k)


def routes_touching_carrier(routes: DataFrame, fact: DataFrame, carrier: str | None = None) -> DataFrame:
    """Routes whose origin is among the carrier's origins or whose destination
    is among its destinations (NULL matching NULL); measures stay all-carrier.

    Written as two null-safe equi-joins against distinct key sets rather than
    one OR semi-join, which would plan as a nested-loop join. The key sets are
    aggregates, so adaptive execution broadcasts them at run time when small.
    """
    if carrier is None:
        return routes
    mine = filter_carrier(fact, carrier)
    origins = mine.select(F.col("departure_airport").alias("_d")).distinct().withColumn("_in_d", F.lit(True))
    dests = mine.select(F.col("arrival_airport").alias("_a")).distinct().withColumn("_in_a", F.lit(True))
    out = routes.join(origins, routes["departure_airport"].eqNullSafe(origins["_d"]), "left")
    out = out.join(dests, out["arrival_airport"].eqNullSafe(dests["_a"]), "left")
    keep = F.coalesce(F.col("_in_d"), F.lit(False)) | F.coalesce(F.col("_in_a"), F.lit(False))
    return out.where(keep).select(*routes.columns)


def top_routes(routes: DataFrame, fact: DataFrame, carrier: str | None = None, k: int = TOP_K) -> DataFrame:
    """Highest-traffic routes among those touching the carrier (or all routes)."""
    touched = routes_touching_carrier(routes, fact, carrier)
    order = [F.desc_nulls_last("flight_count")] + [F.asc_nulls_last(c) for c in ROUTE_KEYS]
    cols = [*ROUTE_KEYS, "flight_count", "avg_distance_km", "avg_revenue_usd"]
    return _ranked_top(touched, order, cols, k)


def carrier_report_frames(
    totals: DataFrame,
    airlines: DataFrame,
    routes: DataFrame,
    airports: DataFrame,
    carrier: str | None = None,
) -> dict[str, DataFrame]:
    """Every dataset the carrier dashboard shows, for one carrier choice, from flight totals and summaries."""
    mine = filter_carrier(totals, carrier)
    return {
        "distinct_carriers": distinct_carriers(totals),
        "kpi_scorecard": totals_of.kpi_scorecard(mine),
        "delay_share": totals_of.delay_share(mine),
        "top_carriers": top_carriers(airlines),
        "top_airports": top_airports(airports),
        "top_routes": top_routes(routes, totals, carrier),
    }


def carrier_report(frames: dict[str, DataFrame]) -> DataFrame:
    """The dashboard datasets stacked into one long table.

    Columns: section, position (row order within the section, from 1), label and
    label_to (code of a carrier or airport; of a route both ends), city and city_to,
    metric and value. A row of a dataset has one row per metric here.
    """

    def stack(section: str, order: list[Column], metrics: list[str], **labels: str) -> DataFrame:
        # Every dataset is a short list, so one task can number it.
        rows = frames[section].withColumn("position", F.row_number().over(Window.orderBy(*order)))
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        texts = [
            (F.col(labels[name]) if name in labels else F.lit(None)).cast("string").alias(name)
            for name in ("label", "label_to", "city", "city_to")
        ]
        return rows.select(F.lit(section).alias("section"), "position", *texts, F.inline(pairs))

    frames = {**frames, "distinct_carriers": frames["distinct_carriers"].withColumn("carrier", F.lit(None))}
    rank = [F.col("rank")]
    parts = [
        stack("distinct_carriers", [F.col("airline_code")], ["carrier"], label="airline_code"),
        stack("kpi_scorecard", [F.lit(1)], ["total_flights", "total_revenue_usd", "total_passengers", "mean_delay_min"]),
        stack("delay_share", [F.desc("flight_records"), F.col("delay_tier")], ["flight_records", "share"], label="delay_tier"),
        stack("top_carriers", rank, ["total_revenue_usd", "avg_delay_min"], label="airline_code"),
        stack("top_airports", rank, ["departures", "total_passengers_departed"], label="departure_airport", city="dep_city"),
        stack("top_routes", rank, ["flight_count", "avg_distance_km", "avg_revenue_usd"],
              label="departure_airport", label_to="arrival_airport", city="dep_city", city_to="arr_city"),
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_figures(report: DataFrame) -> DataFrame:
    """The dashboard's main figure of each row: section, position, label, label_to and value.

    A headline figure is a row of its own, labelled with its name; delay classes are
    listed by records (delay_distribution) and by share (delay_share).
    """
    main = {"top_carriers": "total_revenue_usd", "top_airports": "departures", "top_routes": "flight_count"}
    kpi = F.col("section") == "kpi_scorecard"
    order = F.array_position(
        F.array(*map(F.lit, ["total_flights", "total_revenue_usd", "total_passengers", "mean_delay_min"])), F.col("metric")
    )
    section = F.when(F.col("metric") == "flight_records", "delay_distribution").otherwise(F.col("section"))
    shown = F.col("section").isin("distinct_carriers", "kpi_scorecard", "delay_share")
    for name, metric in main.items():
        shown = shown | ((F.col("section") == name) & (F.col("metric") == metric))
    return report.where(shown).select(
        section.alias("section"),
        F.when(kpi, order).otherwise(F.col("position")).cast("int").alias("position"),
        F.when(kpi, F.col("metric")).otherwise(F.col("label")).alias("label"),
        "label_to",
        "value",
    )


# Reference SQL (DuckDB dialect) for the reports with no carrier chosen.
DISTINCT_CARRIERS_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT DISTINCT airline_code FROM fact WHERE airline_code IS NOT NULL ORDER BY airline_code
"""

KPI_SCORECARD_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT count(*) AS total_flights, coalesce(sum(ticket_revenue_usd), 0.0) AS total_revenue_usd,
       CAST(coalesce(sum(passengers_boarded), 0) AS BIGINT) AS total_passengers,
       avg(delay_minutes) AS mean_delay_min
FROM fact
"""

DELAY_DISTRIBUTION_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT delay_category AS delay_tier, count(*) AS flight_records
FROM fact GROUP BY delay_category ORDER BY flight_records DESC, delay_tier
"""

DELAY_SHARE_SQL = f"""
WITH d AS ({DELAY_DISTRIBUTION_SQL})
SELECT delay_tier, flight_records, flight_records / (SELECT sum(flight_records) FROM d) AS share
FROM d ORDER BY flight_records DESC, delay_tier
"""

TOP_CARRIERS_SQL = f"""
WITH s AS ({AIRLINE_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue_usd DESC NULLS LAST, airline_code ASC NULLS LAST) AS INTEGER) AS rank,
       airline_code, total_revenue_usd, avg_delay_min
FROM s ORDER BY rank LIMIT 10
"""

TOP_AIRPORTS_SQL = f"""
WITH s AS ({AIRPORT_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY departures DESC NULLS LAST, departure_airport ASC NULLS LAST,
           dep_city ASC NULLS LAST, dep_country ASC NULLS LAST) AS INTEGER) AS rank,
       departure_airport, dep_city, dep_country, departures, total_passengers_departed
FROM s ORDER BY rank LIMIT 10
"""

ROUTES_TOUCHING_CARRIER_SQL = ROUTE_SUMMARY_SQL

TOP_ROUTES_SQL = f"""
WITH s AS ({ROUTE_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY flight_count DESC NULLS LAST, departure_airport ASC NULLS LAST,
           arrival_airport ASC NULLS LAST, dep_city ASC NULLS LAST, arr_city ASC NULLS LAST) AS INTEGER) AS rank,
       departure_airport, arrival_airport, dep_city, arr_city, flight_count, avg_distance_km, avg_revenue_usd
FROM s ORDER BY rank LIMIT 10
"""

__all__ = [
    "DELAY_CLASSES",
    "TOP_K",
    "carrier_report",
    "carrier_report_frames",
    "delay_distribution",
    "delay_share",
    "distinct_carriers",
    "filter_carrier",
    "kpi_scorecard",
    "routes_touching_carrier",
    "top_airports",
    "top_carriers",
    "top_routes",
]
