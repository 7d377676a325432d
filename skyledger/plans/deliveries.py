"""Load deliveries of flights that overlap: each row is loaded once, however often it is delivered.

Rows that fail a check go to the table ``quarantined_flights`` with their reasons. Rows equal to
one that was loaded before are skipped; only the months that a delivery holds are compared.
The rest is appended to ``loaded_flights``, which keeps the raw rows, and to the published fact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import lenient_timestamp
from ..operators.fact import fact_flights
from ..operators.quality import quarantine_reasons
from .adaptive import store_fact, store_summaries
from .incremental import BatchAlreadyApplied
from .published import Stored, newest_record, publish, read_stored, write_by_month, write_table


class DeliveryCounts(NamedTuple):
    received: int
    quarantined: int
    repeated: int
    loaded: int


def load_delivery(spark: SparkSession, flights: DataFrame, airports: DataFrame, target: str, delivery: str) -> DeliveryCounts:
    """Load one delivery of raw flights into the tables published in ``target``, which may be none yet.

    Rows are equal if all their columns are; NULL equals NULL and NaN equals NaN. All tables
    change at the same moment. Raises ``BatchAlreadyApplied``, and changes nothing, for a
    delivery that was loaded before.
    """
    _, before = newest_record(spark, target)
    done = before["loaded_flights"].batches if "loaded_flights" in before else ()
    if delivery in done:
        raise BatchAlreadyApplied(f"delivery {delivery!r} was already loaded")

    departure = lenient_timestamp(F.col("scheduled_departure"), flights.schema["scheduled_departure"].dataType)
    months = {"flight_year": F.year("_departure"), "flight_month": F.month("_departure")}
    checks = quarantine_reasons(flights.withColumn("_departure", departure), airports, "_departure")
    received = write_table(checks.withColumns(months).drop("_departure"), target, "received_flights")
    checked = read_stored(spark, target, "received_flights", received)
    refused = write_by_month(checked.where("size(reasons) > 0").withColumn("delivery", F.lit(delivery)), target, "quarantined_flights")

    rows = checked.where("size(reasons) = 0").drop("reasons")
    new = rows.withColumn("_new", F.lit(True))
    if "loaded_flights" in before:
        present = {tuple(m) for m in rows.select(*months).distinct().collect()}
        own = tuple(p for p in before["loaded_flights"].parts if (p.flight_year, p.flight_month) in present)
        loaded = read_stored(spark, target, "loaded_flights", before["loaded_flights"]._replace(parts=own))
        new = new.unionByName(loaded.withColumn("_new", F.lit(False)))
    new = new.groupBy(*rows.columns).agg(F.bool_and("_new").alias("_new")).where("_new").drop("_new")
    added = {"quarantined_flights": refused, "loaded_flights": write_by_month(new, target, "loaded_flights")}
    accepted = read_stored(spark, target, "loaded_flights", added["loaded_flights"]).drop(*months)
    added |= store_fact(spark, fact_flights(accepted, airports), target)

    def append(name: str, stored: Stored) -> Stored:
        return stored._replace(parts=(before[name].parts if name in before else ()) + stored.parts, batches=(*done, delivery))

    tables = {name: append(name, stored) for name, stored in added.items()}
    publish(spark, target, {**tables, **store_summaries(spark, tables["flight_totals"], target)})
    loaded_rows = added["loaded_flights"].rows
    return DeliveryCounts(received.rows, refused.rows, received.rows - refused.rows - loaded_rows, loaded_rows)
