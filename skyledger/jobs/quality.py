"""Data-quality jobs over a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..plans.quarantine import quarantine_flights, quarantine_table
from ..session import new_work_dir
from ..sources.tables import SOURCE_TABLES, read_table

log = logging.getLogger(__name__)


def flights_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights into clean and quarantined tables; return the quarantined rows."""
    out = new_work_dir(spark, "quarantine")
    counts = quarantine_flights(
        spark, read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"), out
    )
    log.info("quarantine outcome: %s", {r["outcome"]: r["rows"] for r in counts.collect()})
    return quarantine_table(spark, out)


def flights_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flights_exact_dedup(read_table(spark, data_dir, "flights"))


def flight_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flight_id_conflicts(read_table(spark, data_dir, "flights"))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_airport_codes(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def airport_code_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.airport_code_duplicates(read_table(spark, data_dir, "airports"))


def departure_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.departure_time_audit(read_table(spark, data_dir, "flights"))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the five source tables."""
    return quality.column_null_profile({t: read_table(spark, data_dir, t) for t in SOURCE_TABLES})


def carrier_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.carrier_code_variants(read_table(spark, data_dir, "flights"))


def fleet_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fleet_register_audit(read_table(spark, data_dir, "aircraft"))
