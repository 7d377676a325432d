"""Fact, summary and report jobs over a data folder.

Each job takes the caller's session and the folder holding the source tables
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import fact as fact_ops
from ..operators import dashboards, reports, summaries, totals
from ..session import new_work_dir
from ..sources.tables import read_table


def fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient flight fact from ``flights`` and ``airports``."""
    return fact_ops.fact_flights(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def fact_flights_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient flight fact from the delay-cause layout ``flight_causes``."""
    return fact_ops.fact_flights(
        read_table(spark, data_dir, "flight_causes"), read_table(spark, data_dir, "airports")
    )


def fact_flights_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict flight fact from ``flights`` and ``airports``."""
    return fact_ops.fact_flights_staged(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    )


def airline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.airline_summary(fact_flights(spark, data_dir))


def airline_summary_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.airline_summary_staged(fact_flights_staged(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.route_summary(fact_flights(spark, data_dir))


def route_summary_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.route_summary_staged(fact_flights_staged(spark, data_dir))


def airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.airport_summary(fact_flights(spark, data_dir))


def airport_summary_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.airport_summary_staged(fact_flights_staged(spark, data_dir))


def distinct_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_carriers(fact_flights(spark, data_dir))


def kpi_scorecard(spark: SparkSession, data_dir: str, carrier: str | None = None) -> DataFrame:
    return reports.kpi_scorecard(fact_flights(spark, data_dir), carrier)


def delay_distribution(spark: SparkSession, data_dir: str, carrier: str | None = None) -> DataFrame:
    return reports.delay_distribution(fact_flights(spark, data_dir), carrier)


def delay_share(spark: SparkSession, data_dir: str, carrier: str | None = None) -> DataFrame:
    return reports.delay_share(fact_flights(spark, data_dir), carrier)


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_carriers(airline_summary(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_airports(airport_summary(spark, data_dir))


def routes_touching_carrier(spark: SparkSession, data_dir: str, carrier: str | None = None) -> DataFrame:
    fact = fact_flights(spark, data_dir)
    return reports.routes_touching_carrier(summaries.route_summary(fact), fact, carrier)


def top_routes(spark: SparkSession, data_dir: str, carrier: str | None = None) -> DataFrame:
    fact = fact_flights(spark, data_dir)
    return reports.top_routes(summaries.route_summary(fact), fact, carrier)


def carrier_report(spark: SparkSession, data_dir: str, carrier: str | None = None) -> DataFrame:
    """All dashboard datasets for one carrier choice, stacked into one long table.

    The flights are read once, into totals by carrier, route and delay class; every
    dataset follows from that small table, which is kept in a work folder.
    """
    path = new_work_dir(spark, "report-totals")
    totals.flight_totals(fact_flights(spark, data_dir)).write.parquet(path)
    sums = spark.read.parquet(path)
    frames = reports.carrier_report_frames(
        sums, totals.airline_summary(sums), totals.route_summary(sums), totals.airport_summary(sums), carrier
    )
    return reports.carrier_report(frames)


def all_carrier_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard of every carrier and of all together, written so that each can be read alone."""
    path = new_work_dir(spark, "dashboards")
    totals.flight_totals(fact_flights(spark, data_dir)).write.parquet(f"{path}/totals")
    dashboards.write_dashboards(dashboards.carrier_dashboards(spark.read.parquet(f"{path}/totals")), f"{path}/reports")
    return dashboards.open_dashboards(spark, f"{path}/reports").drop("reader")
