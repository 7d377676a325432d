"""Idempotent table sinks for streaming aggregations.

``CurrentTableSink`` receives the rows an update-mode aggregation emits in each
micro-batch and writes the whole current table after it: the table as the batch
before left it, with the changed keys replaced. Two folders take turns, so the table
being read is never the one being written, a batch replayed after a failure starts
from the same state as the first time, and storage stays at twice the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.io import dataset_exists

VERSION = "_batch_id"


class CurrentTableSink:
    """foreachBatch writer keeping the latest row per key across micro-batches."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot{batch_id % 2}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(VERSION, F.lit(batch_id).cast("bigint"))
        if batch_id == 0:
            # A new query starts a new table, whatever an earlier one left here.
            rows.limit(0).write.mode("overwrite").parquet(self._slot(1))
        else:
            before = batch.sparkSession.read.parquet(self._slot(batch_id - 1))
            values = [c for c in before.columns if c not in (*self.keys, VERSION)]
            latest = rows.unionByName(before).groupBy(*self.keys).agg(F.max_by(F.struct(*values), VERSION).alias("_row"))
            rows = latest.select(*self.keys, "_row.*", F.lit(batch_id).cast("bigint").alias(VERSION))
        rows.write.mode("overwrite").parquet(self._slot(batch_id))

    def read_current(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        """The table after the last finished batch (NULL keys group together)."""
        slots = [spark.read.parquet(self._slot(n)) for n in range(2) if dataset_exists(spark, self._slot(n))]
        if not slots:
            raise FileNotFoundError(f"no batches written to {self.path}")
        versions = [s.agg(F.coalesce(F.max(VERSION), F.lit(-1))).first()[0] for s in slots]
        current = slots[versions.index(max(versions))].drop(VERSION)
        return current.select(*columns) if columns else current


def run_to_completion(writer, checkpoint: str):
    """Start a streaming write that processes all available input, then wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
