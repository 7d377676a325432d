"""Streaming views of the flight status feed.

Files may arrive in any order and however late, and no message is left out for it.
Re-delivered copies share their ``update_id``; the ids seen are kept as state without
a time limit, so run these streams with the RocksDB state store, which keeps state on
disk. Only ``late_updates_watermark_stream`` bounds its state and drops late messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import utc_instant
from ..operators.feed import message_order, normalized_status
from .sinks import CurrentTableSink, run_to_completion

UPDATES_SCHEMA = (
    "update_id BIGINT, flight_id BIGINT, status STRING, delay_minutes DOUBLE, source STRING, "
    "event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
)
# Event-time watermark of the bounded-state hourly counts.
EVENT_WATERMARK = "2 hours"
STATUS_COLUMNS = ["flight_id", "status", "status_time", "update_id", "latest_delay_minutes", "messages"]


def read_updates_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def watermark_time(column: str) -> Column:
    """Instant of a zone-less time (read as UTC), as watermarks require a
    zone-aware timestamp; independent of the session time zone."""
    return utc_instant(F.col(column))


def status_latest_stream(updates: DataFrame) -> DataFrame:
    """Update-mode aggregation: the current status row of every flight touched."""
    messages = updates.dropDuplicates(["update_id"])
    with_delay = F.when(
        F.col("delay_minutes").isNotNull(), message_order(F.col("delay_minutes").alias("delay_minutes"))
    )
    agg = messages.groupBy("flight_id").agg(
        F.max(message_order(F.col("status").alias("status"))).alias("latest"),
        F.max(with_delay).alias("latest_delay"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.select(
        "flight_id",
        normalized_status(F.col("latest.status")).alias("status"),
        F.col("latest._event_time").alias("status_time"),
        F.col("latest._update_id").alias("update_id"),
        F.col("latest_delay.delay_minutes").alias("latest_delay_minutes"),
        "messages",
    )


def run_status_latest(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all available feed files into the current-status table; return that table.

    Restarting with the same ``checkpoint`` continues after the last
    committed batch; a batch that was running when the query stopped is
    replayed.
    """
    sink = CurrentTableSink(output, ["flight_id"])
    stream = status_latest_stream(read_updates_stream(spark, source_dir, max_files_per_trigger))
    run_to_completion(stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return sink.read_current(spark, STATUS_COLUMNS)


def status_counts_hourly_stream(updates: DataFrame) -> DataFrame:
    """Update-mode counts of distinct messages per event hour and normalized status."""
    messages = updates.dropDuplicates(["update_id"]).where(F.col("event_time").isNotNull())
    t = F.col("event_time")
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return messages.groupBy(
        hour_start.alias("hour_start"),
        normalized_status(F.col("status")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def run_status_counts_hourly(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    sink = CurrentTableSink(output, ["hour_start", "status"])
    stream = status_counts_hourly_stream(read_updates_stream(spark, source_dir, max_files_per_trigger))
    run_to_completion(stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return sink.read_current(spark, ["hour_start", "status", "messages"])


def late_updates_watermark_stream(updates: DataFrame, watermark: str = EVENT_WATERMARK) -> DataFrame:
    """Append-mode hourly counts with bounded state.

    The event-time watermark trails the latest event time by ``watermark``;
    messages older than it are dropped, each hour is emitted once when the
    watermark passes its end, and its state is then released.
    """
    timed = (
        updates.where(F.col("event_time").isNotNull())
        .withColumn("_event_wm", watermark_time("event_time"))
        .withWatermark("_event_wm", watermark)
    )
    messages = timed.dropDuplicatesWithinWatermark(["update_id"])
    counts = messages.groupBy(
        F.window("_event_wm", "1 hour").alias("w"), normalized_status(F.col("status")).alias("status")
    ).agg(F.count(F.lit(1)).alias("messages"))
    # Counted from the epoch, so the session time zone plays no part.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour_start = F.timestamp_add("SECOND", F.unix_seconds("w.start"), epoch)
    return counts.select(hour_start.alias("hour_start"), "status", "messages")


def run_late_updates_watermark(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append finalized hours to a Parquet dataset (exactly once via the file sink log)."""
    stream = late_updates_watermark_stream(read_updates_stream(spark, source_dir, max_files_per_trigger))
    run_to_completion(stream.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)
