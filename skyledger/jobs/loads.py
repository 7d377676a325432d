"""Storage jobs over a data folder: CSV round trip, month-partitioned fact and combined history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import combined_flight_history as build_history
from ..plans.partitions import read_fact_month, write_fact_by_month
from ..session import new_work_dir
from ..sources.io import export_csv, read_export
from ..sources.schemas import FACT_SCHEMA
from ..sources.tables import read_table
from .core import fact_flights

# The month a one-month read returns by default.
DEFAULT_MONTH = (2025, 3)


def export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lenient fact as header CSV and read it back with the fact's schema."""
    out = new_work_dir(spark, "export")
    path = f"{out}/fact_flights.csv"
    export_csv(fact_flights(spark, data_dir), path)
    return read_export(spark, path, FACT_SCHEMA)


def fact_month_partitions(spark: SparkSession, data_dir: str, year: int = DEFAULT_MONTH[0],
                          month: int = DEFAULT_MONTH[1]) -> DataFrame:
    """Store the lenient fact partitioned by year and month; read one month back."""
    out = new_work_dir(spark, "fact_by_month")
    write_fact_by_month(fact_flights(spark, data_dir), out)
    return read_fact_month(spark, out, year, month)


def combined_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flights of both download layouts as one history; read it back."""
    out = new_work_dir(spark, "flight-history")
    build_history(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "flight_causes")).write.parquet(out)
    return spark.read.parquet(out)
