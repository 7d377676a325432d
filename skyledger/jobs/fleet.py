"""Airframe, movement, yield and status-history jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import connections, fleet, movements, notice
from ..sources.tables import read_table


def aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.aircraft_utilisation(read_table(spark, data_dir, "aircraft"), read_table(spark, data_dir, "aircraft_legs"))


def route_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.route_yield(read_table(spark, data_dir, "flights"))


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.flight_status_history(read_table(spark, data_dir, "flight_updates"))


def route_turnaround_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.route_turnaround_gaps(read_table(spark, data_dir, "aircraft_legs"))


def knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.knock_on_delay(read_table(spark, data_dir, "aircraft_legs"))


def stand_occupancy_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.stand_occupancy_peak(read_table(spark, data_dir, "aircraft_legs"))


def aircraft_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.aircraft_type_performance(
        read_table(spark, data_dir, "aircraft"), read_table(spark, data_dir, "aircraft_legs")
    )


def delay_notice_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice.delay_notice_by_carrier(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "flight_updates")
    )


def one_stop_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.one_stop_markets(read_table(spark, data_dir, "aircraft_legs"))


def next_flight_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.next_flight_after_cancellation(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "flight_updates")
    )


def hub_delay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.hub_delay_spread(read_table(spark, data_dir, "aircraft_legs"))
