"""Streaming builds over flight files as they arrive.

Each arriving flights row becomes fact rows by the lenient rules (a
stream-static join with the airport list), appended once to a Parquet
dataset; the file sink's commit log makes the append exactly once across
restarts. Running aggregations keep no watermark, so late rows for days
already seen still update their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.analytics import airport_roles_by_day
from ..operators.fact import FACT_COLUMNS, fact_flights
from ..sources.schemas import FLIGHTS_SCHEMA
from .sinks import CurrentTableSink, run_to_completion


def read_flights_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FLIGHTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_fact_append(
    spark: SparkSession, source_dir: str, airports: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the lenient fact of every new flights row to ``output``; return the dataset."""
    fact = fact_flights(read_flights_stream(spark, source_dir, max_files_per_trigger), airports)
    run_to_completion(fact.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output).select(*FACT_COLUMNS)


def run_delay_distribution(
    spark: SparkSession, source_dir: str, airports: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running flight records per delay class; return the current counts."""
    fact = fact_flights(read_flights_stream(spark, source_dir, max_files_per_trigger), airports)
    counts = fact.groupBy(F.col("delay_category").alias("delay_tier")).agg(F.count(F.lit(1)).alias("flight_records"))
    sink = CurrentTableSink(output, ["delay_tier"])
    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    current = sink.read_current(spark, ["delay_tier", "flight_records"])
    return current.orderBy(F.desc("flight_records"), F.asc("delay_tier"))


def run_airport_daily_movements(
    spark: SparkSession, source_dir: str, airports: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running departures and arrivals per airport and day, late rows included."""
    fact = fact_flights(read_flights_stream(spark, source_dir, max_files_per_trigger), airports)
    counts = airport_roles_by_day(fact).groupBy("airport", "flight_date").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    sink = CurrentTableSink(output, ["airport", "flight_date"])
    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    current = sink.read_current(spark, ["airport", "flight_date", "departures", "arrivals"])
    return current.select("*", (F.col("departures") + F.col("arrivals")).alias("movements"))
