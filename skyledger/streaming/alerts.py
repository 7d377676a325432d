"""Alerts for cancelled and diverted flights as their messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feed import normalized_status
from .sinks import run_to_completion
from .status import read_updates_stream

DISRUPTED = ("cancelled", "diverted")
FLIGHT_COLUMNS = ("airline_code", "flight_number", "departure_airport", "arrival_airport", "passengers_boarded")


def disruption_alerts(updates: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per message and flight it concerns; NULL flight columns if the flight is unknown.

    Copies of a message raise one alert, however late they come: the ids of disruption
    messages, a small part of the feed, are kept as state without a time limit. An id
    that several different flights carry raises an alert for each.
    """
    status = normalized_status(F.col("status"))
    messages = updates.where(status.isin(*DISRUPTED)).dropDuplicates(["update_id"])
    known = flights.where("flight_id IS NOT NULL").select("flight_id", *FLIGHT_COLUMNS).distinct()
    return messages.select("update_id", "flight_id", status.alias("status"), "event_time", "received_at").join(
        known, "flight_id", "left"
    ).select("update_id", "flight_id", "status", "event_time", "received_at", *FLIGHT_COLUMNS)


def run_disruption_alerts(
    spark: SparkSession, source_dir: str, flights: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the alerts of all new messages to ``output``, each once across restarts; return the dataset."""
    alerts = disruption_alerts(read_updates_stream(spark, source_dir, max_files_per_trigger), flights)
    run_to_completion(alerts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)


# Reference SQL (DuckDB dialect).
DISRUPTION_ALERTS_SQL = f"""
WITH m AS (SELECT DISTINCT update_id, flight_id, lower(trim(status)) AS status, event_time, received_at FROM flight_updates
           WHERE lower(trim(status)) IN {DISRUPTED}),
f AS (SELECT DISTINCT flight_id, {", ".join(FLIGHT_COLUMNS)} FROM flights)
SELECT m.*, f.* EXCLUDE (flight_id) FROM m LEFT JOIN f ON m.flight_id = f.flight_id
"""
