"""The lenient (adaptive) end-to-end load.

Ingest flights (header CSV, inferred types), airports (JSON, array or one
object per line) and aircraft (Parquet); land them unchanged as ``raw_*``
tables; build the lenient fact from the landed flights and airports; sum it up
and make ``dim_airline``, ``dim_route`` and ``dim_airport`` from the sums; publish
all seven tables at once and export the last four as header CSV. Every output is
replaced on each run, so a re-run (or a retry after a partial attempt) leaves the
same tables as one clean run, and a failing run leaves those of the run before.

Layout under ``target``: see ``published`` for the tables; ``exports/<table>.csv``
and ``_run/fallbacks`` (the column fallbacks used).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import totals
from ..operators.fact import fact_flights
from ..operators.percentiles import delay_sketches
from ..profiles import resolve_adaptive_flights
from ..session import run_concurrently
from ..sources.io import export_csv, scan_csv, scan_json, scan_parquet
from .published import Stored, open_published, publish, published_counts, read_stored, write_by_month, write_table

log = logging.getLogger(__name__)

RAW_TABLES = ("raw_flights", "raw_airports", "raw_aircrafts")
PUBLISHED_TABLES = ("fact_flights", "dim_airline", "dim_route", "dim_airport")


def land_raw_tables(spark: SparkSession, sources: dict[str, DataFrame], target: str) -> dict[str, Stored]:
    """Write each source as read, all side by side."""
    return run_concurrently({name: (lambda n=name, d=df: write_table(d, target, n)) for name, df in sources.items()})


def record_fallbacks(spark: SparkSession, messages: list[str], target: str) -> None:
    """Write the column fallbacks of this run next to its outputs."""
    schema = T.StructType([T.StructField("fallback", T.StringType())])
    # A handful of messages at most: one file is enough.
    notes = spark.createDataFrame([(m,) for m in messages], schema).coalesce(1)
    notes.write.mode("overwrite").json(f"{target}/_run/fallbacks")


def store_fact(spark: SparkSession, fact: DataFrame, target: str) -> dict[str, Stored]:
    """Write fact rows and what is kept up to date from them, totals and delay sketches, all by month."""
    flights = write_by_month(fact, target, "fact_flights")
    stored = read_stored(spark, target, "fact_flights", flights)
    derived = {"flight_totals": totals.flight_totals(stored, by_month=True), "delay_sketches": delay_sketches(stored)}
    return {"fact_flights": flights, **run_concurrently({n: (lambda n=n, d=d: write_by_month(d, target, n)) for n, d in derived.items()})}


def store_summaries(spark: SparkSession, flight_totals: Stored, target: str) -> dict[str, Stored]:
    """Write the carrier, route and airport summaries that follow from the totals."""
    sums = read_stored(spark, target, "flight_totals", flight_totals)
    summaries = {
        "dim_airline": totals.airline_summary(sums),
        "dim_route": totals.route_summary(sums),
        "dim_airport": totals.airport_summary(sums),
    }
    return run_concurrently({name: (lambda n=name, d=df: write_table(d, target, n)) for name, df in summaries.items()})


def run_adaptive(
    spark: SparkSession,
    flights_csv: str,
    airports_json: str,
    aircraft_parquet: str,
    target: str,
    overrides: dict[str, str] | None = None,
    flights_schema: str | None = None,
) -> DataFrame:
    """Run the lenient load into ``target``; return (table_name, row_count) per written table.

    Flight column types are inferred from the CSV (one extra pass over it)
    unless ``flights_schema`` declares them.
    """
    sources = {
        "raw_flights": scan_csv(spark, flights_csv, schema=flights_schema),
        "raw_airports": scan_json(spark, airports_json),
        "raw_aircrafts": scan_parquet(spark, aircraft_parquet),
    }
    resolution = resolve_adaptive_flights(sources["raw_flights"].columns, overrides)
    stored = land_raw_tables(spark, sources, target)
    flights, airports = (read_stored(spark, target, name, stored[name]) for name in ("raw_flights", "raw_airports"))
    stored |= publish_fact(spark, fact_flights(flights, airports, resolution=resolution), target, stored)
    record_fallbacks(spark, resolution.fallbacks, target)
    return published_counts(spark, {name: stored[name] for name in (*RAW_TABLES, *PUBLISHED_TABLES)})


def publish_fact(spark: SparkSession, fact: DataFrame, target: str, others: dict[str, Stored] | None = None) -> dict[str, Stored]:
    """Replace all tables of ``target`` by the lenient fact, its summaries and the ``others``; export fact and summaries."""
    stored = store_fact(spark, fact, target)
    stored |= store_summaries(spark, stored["flight_totals"], target)
    tables = publish(spark, target, {**(others or {}), **stored}, replace_all=True)
    run_concurrently({n: (lambda n=n: export_csv(tables[n], f"{target}/exports/{n}.csv")) for n in PUBLISHED_TABLES})
    return stored


def open_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """All tables of the last load into ``target``, also for an application that didn't load them.

    They can be used by name as well. A table that was never published there raises FileNotFoundError.
    """
    return open_published(spark, target, *RAW_TABLES, *PUBLISHED_TABLES)


def read_fallbacks(spark: SparkSession, target: str) -> DataFrame:
    """The column fallbacks recorded by the last run into ``target``."""
    return spark.read.schema("fallback string").json(f"{target}/_run/fallbacks").select(F.col("fallback"))
