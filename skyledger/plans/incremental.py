"""Keep published flights current: append a batch, or replace a month by a corrected delivery.

New rows are written beside the stored ones, which are neither read nor written again. The
summaries follow from the totals of each month, a small table. Fact and summaries change at
the same moment; the CSV exports stay as the full load wrote them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators.fact import fact_flights
from .adaptive import store_fact, store_summaries
from .published import Stored, publish, require_tables

log = logging.getLogger(__name__)


class BatchAlreadyApplied(ValueError):
    """The batch id belongs to a batch that was appended before."""


def applied_batches(spark: SparkSession, target: str) -> tuple[str, ...]:
    """Ids of the batches appended since the last full load, in order."""
    return require_tables(spark, target, "fact_flights")["fact_flights"].batches


def _publish_months(spark: SparkSession, target: str, before: dict[str, Stored], added: dict[str, Stored], batches: tuple[str, ...]) -> None:
    months = {name: before[name]._replace(parts=before[name].parts + new.parts, batches=batches) for name, new in added.items()}
    publish(spark, target, {**months, **store_summaries(spark, months["flight_totals"], target)})


def apply_batch(spark: SparkSession, flights_batch: DataFrame, airports: DataFrame, target: str, batch_id: str) -> int:
    """Append raw flights to the tables published in ``target``; return the batch's number, from 1.

    Updates fact_flights, dim_airline, dim_route and dim_airport. Raises ``BatchAlreadyApplied``
    when ``batch_id`` was appended before and FileNotFoundError when no fact was published.
    """
    tables = require_tables(spark, target, "fact_flights", "flight_totals")
    batches = tables["fact_flights"].batches
    if batch_id in batches:
        raise BatchAlreadyApplied(f"batch {batch_id!r} was already applied")
    added = store_fact(spark, fact_flights(flights_batch, airports), target)
    _publish_months(spark, target, tables, added, (*batches, batch_id))
    log.info("applied batch %s as number %d", batch_id, len(batches) + 1)
    return len(batches) + 1


def replace_month(spark: SparkSession, flights: DataFrame, airports: DataFrame, target: str, year: int, month: int) -> None:
    """Replace all published flights of one month by ``flights``, a corrected delivery of that month.

    Files of other months stay as they are, and so does the list of appended batches. Raises
    ValueError, and changes nothing, if a flight doesn't depart in that month. Without any
    flight the month becomes empty. Replacing it again by the same flights changes no rows.
    """
    tables = require_tables(spark, target, "fact_flights", "flight_totals")
    added = store_fact(spark, fact_flights(flights, airports), target)
    strays = sum(part.rows for part in added["fact_flights"].parts if (part.flight_year, part.flight_month) != (year, month))
    if strays:
        raise ValueError(f"{strays} flights of the delivery don't depart in {year}-{month:02}")
    others = {
        name: tables[name]._replace(parts=tuple(p for p in tables[name].parts if (p.flight_year, p.flight_month) != (year, month)))
        for name in added
    }
    _publish_months(spark, target, others, added, tables["fact_flights"].batches)
