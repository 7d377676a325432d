"""The dashboards of all carriers at once, from the flight totals.

A report per carrier would read the totals once for each. Here every carrier's figures come
from one grouping, and its routes from an index that tells for each airport which carriers
leave from it and which arrive: a route belongs to the carriers that leave from its origin
and to those that arrive at its destination.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import totals as totals_of
from .reports import TOP_K, top_airports, top_carriers
from .summaries import ROUTE_KEYS

_KPIS = ("total_flights", "total_revenue_usd", "total_passengers", "mean_delay_min")


def _figures(rows: DataFrame, section: str, position: Column, label: str, value: str, label_to: str | None = None) -> DataFrame:
    return rows.select(
        "carrier", F.lit(section).alias("section"), position.cast("int").alias("position"), F.col(label).alias("label"),
        (F.col(label_to) if label_to else F.lit(None)).cast("string").alias("label_to"), F.col(value).cast("double").alias("value"),
    )


def _place(*order: Column) -> Column:
    return F.row_number().over(Window.partitionBy("carrier").orderBy(*order))


def routes_of_carriers(totals: DataFrame) -> DataFrame:
    """Every route with each carrier that leaves from its origin or arrives at its destination; NULL airports match each other."""
    routes = totals_of.route_summary(totals)
    index = totals.where("airline_code IS NOT NULL")
    touched = []
    for airport in ("departure_airport", "arrival_airport"):
        carriers = index.select(F.col(airport).alias("_airport"), F.col("airline_code").alias("carrier")).distinct()
        touched.append(routes.join(carriers, F.col(airport).eqNullSafe(F.col("_airport"))).drop("_airport"))
    return touched[0].unionByName(touched[1]).dropDuplicates(["carrier", *ROUTE_KEYS])


def carrier_dashboards(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """One report for each carrier, and one for all together, whose carrier is NULL.

    Columns: carrier, section, position (from 1), label, label_to (of a route) and value.
    Flights without a carrier count only in the report for all, and in the measures of
    routes, which cover all carriers. The top carriers and airports stand only in that report.
    """
    each = totals.where("airline_code IS NOT NULL").withColumn("carrier", F.col("airline_code"))
    everyone = F.lit(None).cast("string")
    kpis = each.groupBy("carrier").agg(*totals_of.headline_figures()).unionByName(totals_of.kpi_scorecard(totals).withColumn("carrier", everyone))
    pairs = F.array(*(F.struct(F.lit(name).alias("label"), F.col(name).cast("double").alias("value")) for name in _KPIS))

    classes = each.unionByName(totals.withColumn("carrier", everyone)).groupBy("carrier", "delay_category").agg(F.sum("records").alias("records"))
    classes = classes.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("carrier")))
    by_records = _place(F.desc("records"), F.col("delay_category"))

    routes = routes_of_carriers(totals).unionByName(totals_of.route_summary(totals).withColumn("carrier", everyone))
    rank = _place(F.desc_nulls_last("flight_count"), *(F.asc_nulls_last(key) for key in ROUTE_KEYS))
    routes = routes.withColumn("rank", rank).where(F.col("rank") <= k)
    carriers = top_carriers(totals_of.airline_summary(totals), k).withColumn("carrier", everyone)
    airports = top_airports(totals_of.airport_summary(totals), k).withColumn("carrier", everyone)
    return reduce(DataFrame.unionByName, [
        _figures(kpis.select("carrier", F.posexplode(pairs).alias("place", "kpi")).select("carrier", "place", "kpi.*"),
                 "kpi_scorecard", F.col("place") + 1, "label", "value"),
        _figures(classes, "delay_distribution", by_records, "delay_category", "records"),
        _figures(classes, "delay_share", by_records, "delay_category", "share"),
        _figures(routes, "top_routes", F.col("rank"), "departure_airport", "flight_count", "arrival_airport"),
        _figures(carriers, "top_carriers", F.col("rank"), "airline_code", "total_revenue_usd"),
        _figures(airports, "top_airports", F.col("rank"), "departure_airport", "departures"),
    ])


def write_dashboards(dashboards: DataFrame, path: str) -> None:
    """Write the reports so that one carrier's can be read alone: a folder for each, named ``=`` and the code, or ``all``."""
    reader = F.coalesce(F.concat(F.lit("="), "carrier"), F.lit("all"))
    dashboards.withColumn("reader", reader).repartition("reader").write.mode("overwrite").partitionBy("reader").parquet(path)


def open_dashboards(spark: SparkSession, path: str) -> DataFrame:
    """All reports that ``write_dashboards`` wrote, with the name of their folder as reader."""
    return spark.read.schema(
        "carrier string, section string, position int, label string, label_to string, value double, reader string"
    ).parquet(path)


def read_dashboard(spark: SparkSession, path: str, carrier: str | None = None) -> DataFrame:
    """The report of one carrier, or of all together, in order; only its own files are read."""
    reader = "all" if carrier is None else f"={carrier}"
    return open_dashboards(spark, path).where(F.col("reader") == reader).drop("reader").orderBy("section", "position")
