"""Validate raw flights before loading: clean rows to one table, the rest to quarantine.

The checks run once: every row is tagged with its reasons and written in a
single pass into a dataset partitioned by ``outcome`` (``accepted`` or
``quarantined``). The clean table and the quarantine table are the two
partitions, so the source is scanned and parsed once whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import quarantine_reasons

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def quarantine_flights(spark: SparkSession, flights: DataFrame, airports: DataFrame, path: str) -> DataFrame:
    """Write tagged rows under ``path`` partitioned by outcome; return (outcome, rows).

    Counts are read back from the written data, so they describe exactly what was
    stored, and kept beside it in ``{path}-counts``.
    """
    tagged = quarantine_reasons(flights, airports)
    outcome = F.when(F.size("reasons") == 0, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    counts = spark.read.parquet(path).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{path}-counts")
    return spark.read.parquet(f"{path}-counts")


def clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Accepted rows with the source columns only."""
    return spark.read.parquet(path).where(F.col("outcome") == ACCEPTED).drop("reasons", "outcome")


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows with the source columns and their reasons."""
    return spark.read.parquet(path).where(F.col("outcome") == QUARANTINED).drop("outcome")
