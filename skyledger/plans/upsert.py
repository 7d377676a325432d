"""Keep each flight's latest status beside the published flight fact.

Status messages are folded into the table ``flight_status``, one row per flight with its
latest message by the feed's ordering. That is a maximum, so batches may come in any order
and more than once. The view ``fact_flights_current`` shows every row of the published
fact with its status: a merge costs what the status table costs and never rewrites flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feed import message_order
from .published import open_published, publish, read_stored, require_tables, write_table

CURRENT_FACT = "fact_flights_current"

# Flights without an id match no status; in the join they would all meet in one task.
CURRENT_FACT_VIEW = f"""
CREATE OR REPLACE VIEW {CURRENT_FACT} AS
SELECT f.*, lower(trim(s.latest.status)) AS current_status, s.latest._event_time AS status_time
FROM fact_flights f LEFT JOIN flight_status s ON f.flight_id = s.flight_id
WHERE f.flight_id IS NOT NULL
UNION ALL
SELECT *, CAST(NULL AS STRING), CAST(NULL AS TIMESTAMP_NTZ) FROM fact_flights WHERE flight_id IS NULL
"""


def merge_status(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Fold a batch of status messages into the published tables; return the fact with current_status and status_time.

    Flights without an id or without messages have NULL there. Messages about flights that
    the fact lacks are kept for when the flights are appended, and add no rows.
    """
    tables = require_tables(spark, target, "fact_flights")
    latest = updates.where("flight_id IS NOT NULL").groupBy("flight_id").agg(
        F.max(message_order(F.col("status").alias("status"))).alias("latest")
    )
    if "flight_status" in tables:
        before = read_stored(spark, target, "flight_status", tables["flight_status"])
        latest = latest.unionByName(before).groupBy("flight_id").agg(F.max("latest").alias("latest"))
    publish(spark, target, {"flight_status": write_table(latest, target, "flight_status")})
    return current_fact(spark, target)


def current_fact(spark: SparkSession, target: str) -> DataFrame:
    """The published fact with the status of every flight, also for an application that merged nothing itself."""
    open_published(spark, target, "fact_flights", "flight_status")
    spark.sql(CURRENT_FACT_VIEW)
    return spark.table(CURRENT_FACT)
