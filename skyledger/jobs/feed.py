"""Status-feed, sketch and network jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feed, network, sketches
from ..sources.tables import read_table
from .core import fact_flights


def flight_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.flight_status_latest(read_table(spark, data_dir, "flight_updates"))


def update_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.update_dedup(read_table(spark, data_dir, "flight_updates"))


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_update_report(read_table(spark, data_dir, "flight_updates"))


def approx_distinct_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_routes_per_carrier(read_table(spark, data_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_delay_quantiles(fact_flights(spark, data_dir))


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_routes(read_table(spark, data_dir, "flights"))


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.stratified_flight_sample(read_table(spark, data_dir, "flights"))


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_components(read_table(spark, data_dir, "flights"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_pagerank(read_table(spark, data_dir, "flights"))


def min_legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.min_legs_from_hub(read_table(spark, data_dir, "flights"))


def status_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.status_sequence_audit(read_table(spark, data_dir, "flight_updates"))


def feed_source_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_source_latency(read_table(spark, data_dir, "flight_updates"))


def disruption_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.disruption_by_airport(fact_flights(spark, data_dir), read_table(spark, data_dir, "flight_updates"))


def carrier_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.carrier_delay_recovery(fact_flights(spark, data_dir), read_table(spark, data_dir, "flight_updates"))
