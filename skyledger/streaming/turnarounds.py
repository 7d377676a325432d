"""Alerts for aircraft that arrive with too little time before their next planned departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.movements import TIGHT_MINUTES
from ..session import new_work_dir
from .sinks import run_to_completion


def next_departures(plan: DataFrame) -> DataFrame:
    """Each planned leg whose aircraft goes on from where it ends: leg_id, next_leg_id and next_off.

    Legs of an aircraft are in order of scheduled_off, then leg_id; copies count once.
    """
    placed = plan.dropDuplicates(["leg_id"]).where("registration IS NOT NULL AND scheduled_off IS NOT NULL")
    order = Window.partitionBy("registration").orderBy("scheduled_off", "leg_id")
    following = F.lead(F.struct("leg_id", "departure_airport", "scheduled_off")).over(order)
    return placed.select("leg_id", "arrival_airport", following.alias("next")).where("arrival_airport = next.departure_airport").select(
        "leg_id", F.col("next.leg_id").alias("next_leg_id"), F.col("next.scheduled_off").alias("next_off")
    )


def short_turnaround_alerts(arrivals: DataFrame, following: DataFrame, minutes: int = TIGHT_MINUTES) -> DataFrame:
    """One row per arrival that leaves less than ``minutes`` until the next departure, and how many are missing.

    ``following`` is what ``next_departures`` gives. Only legs that raise an alert are
    remembered, so copies raise none, however late they come.
    """
    known = arrivals.where("on_block IS NOT NULL").select("leg_id", "registration", F.col("arrival_airport").alias("airport"), "on_block")
    short = minutes - F.timestamp_diff("SECOND", F.col("on_block"), F.col("next_off")) / 60
    return known.join(following, "leg_id").withColumn("short_min", short).where("short_min > 0").dropDuplicates(["leg_id"])


def run_short_turnaround_alerts(
    spark: SparkSession, source_dir: str, plan: DataFrame, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the alerts of all new arrivals to ``output``, each once across restarts; return the dataset.

    ``source_dir`` receives Parquet files with the columns of ``plan`` and on_block.
    """
    folder = new_work_dir(spark, "next-departures")
    next_departures(plan).write.parquet(folder)
    stream = spark.readStream.schema(spark.read.parquet(source_dir).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = short_turnaround_alerts(stream.parquet(source_dir), spark.read.parquet(folder))
    run_to_completion(alerts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)


# Reference SQL (DuckDB dialect).
SHORT_TURNAROUND_ALERTS_SQL = f"""
WITH l AS (
    SELECT *, lead(leg_id) OVER w AS next_leg_id, lead(scheduled_off) OVER w AS next_off, lead(departure_airport) OVER w AS next_from
    FROM (SELECT DISTINCT * FROM aircraft_legs WHERE registration IS NOT NULL AND scheduled_off IS NOT NULL)
    WINDOW w AS (PARTITION BY registration ORDER BY scheduled_off, leg_id)
)
SELECT leg_id, registration, arrival_airport AS airport, on_block, next_leg_id, next_off,
       {TIGHT_MINUTES} - epoch(next_off - on_block) / 60 AS short_min
FROM l WHERE arrival_airport = next_from AND {TIGHT_MINUTES} - epoch(next_off - on_block) / 60 > 0
"""
