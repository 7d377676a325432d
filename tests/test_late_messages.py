"""The status streams count every message, in whatever order its file arrives."""

import os

from pyspark.sql import functions as F

from skyledger.operators.feed import flight_status_latest
from skyledger.streaming.status import run_status_counts_hourly, run_status_latest


def test_late_file_is_counted(spark, sf001, scratch_dir):
    updates = spark.read.parquet(os.path.join(sf001, "flight_updates.parquet"))
    sliced = updates.withColumn("slice", F.expr("ntile(6) OVER (ORDER BY received_at)")).cache()
    for part in (1, 2, 4, 5, 3, 6):
        sliced.where(F.col("slice") == part).drop("slice").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    current = run_status_latest(spark, f"{scratch_dir}/feed", f"{scratch_dir}/latest", f"{scratch_dir}/c1", 1)
    expected = flight_status_latest(updates).select(*current.columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, expected.collect()))
    hourly = run_status_counts_hourly(spark, f"{scratch_dir}/feed", f"{scratch_dir}/hourly", f"{scratch_dir}/c2", 1)
    assert hourly.agg(F.sum("messages")).first()[0] == updates.where("event_time IS NOT NULL").dropDuplicates(["update_id"]).count()
