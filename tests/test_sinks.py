"""The table sink applies each micro-batch once, even when it is replayed."""

from __future__ import annotations

import os

from skyledger.streaming.sinks import CurrentTableSink


def test_replayed_batch_is_applied_once(spark, scratch_dir):
    sink = CurrentTableSink(os.path.join(scratch_dir, "t"), ["k"])
    schema = "k string, v bigint"
    sink(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], schema), 0)
    second = spark.createDataFrame([("a", 2), (None, 6)], schema)
    sink(second, 1)
    sink(second, 1)
    got = sorted(map(tuple, sink.read_current(spark, ["k", "v"]).collect()), key=str)
    assert got == sorted([("a", 2), ("b", 1), (None, 6)], key=str)
    sink(spark.createDataFrame([("c", 1)], schema), 0)
    assert [tuple(r) for r in sink.read_current(spark, ["k", "v"]).collect()] == [("c", 1)]
