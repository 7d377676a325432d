"""Operational analytics jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, summaries
from ..sources.tables import read_table
from .core import fact_flights, fact_flights_staged


def monthly_carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_carrier_performance(fact_flights(spark, data_dir))


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_departure_profile(fact_flights(spark, data_dir))


def airport_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.airport_daily_movements(fact_flights(spark, data_dir))


def rolling_7day_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_7day_carrier_delay(fact_flights(spark, data_dir))


def route_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.route_delay_rank(fact_flights(spark, data_dir))


def carrier_monthly_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.carrier_monthly_revenue_share(fact_flights(spark, data_dir))


def delay_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.delay_percentiles_by_carrier(fact_flights(spark, data_dir))


def undirected_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.undirected_route_pairs(fact_flights(spark, data_dir))


def airport_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.airport_connectivity(read_table(spark, data_dir, "flights"))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fleet_summary(read_table(spark, data_dir, "aircraft"))


def carrier_fleet_vs_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.carrier_fleet_vs_traffic(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "aircraft"))


def cause_minutes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cause_minutes_by_carrier(read_table(spark, data_dir, "flight_causes"))


def cancellation_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cancellation_rate_monthly(read_table(spark, data_dir, "flight_causes"))


def route_day_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.route_day_delay_anomalies(fact_flights(spark, data_dir))


def profile_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.profile_reconciliation(
        summaries.airline_summary(fact_flights(spark, data_dir)),
        summaries.airline_summary_staged(fact_flights_staged(spark, data_dir)),
    )


def airport_hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.airport_hourly_delay_profile(fact_flights(spark, data_dir))


def cause_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cause_share_monthly(read_table(spark, data_dir, "flight_causes"))


def carrier_hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.carrier_hub_concentration(read_table(spark, data_dir, "flights"))


def route_punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.route_punctuality_trend(fact_flights(spark, data_dir))
