"""The strict (staged) load: extract, transform and load as separate stages.

Stages exchange Parquet datasets under a staging folder, so each stage can
run alone, in a new session, or be resumed after a stop:

* extract   - read flights CSV, airports JSON and aircraft Parquet and stage
              each unchanged as ``stg_flights``, ``stg_airports``,
              ``stg_aircraft``;
* transform - build the strict fact and its three summaries from the staged
              data and write them as ``fact_flights``, ``airline_summary``,
              ``route_summary``, ``airport_summary``; the fact is written
              first and the summaries read it back, so it is computed once;
* load      - publish the four datasets at once as ``fact_flights``, ``dim_airline``,
              ``dim_route``, ``dim_airport`` and export each as header CSV.

Every stage writes a completion marker (``_stages/<stage>``) after its outputs; a
resumed run skips stages whose marker exists. A stage that starts anew clears the
markers of the stages after it. The marker of the load lies in its target and names
the transform run it published, so it never stands for other data or another target. No stage overwrites
a dataset it reads.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fact import fact_flights_staged
from ..operators.summaries import airline_summary_staged, airport_summary_staged, route_summary_staged
from ..profiles import resolve_staged_flights
from ..session import run_concurrently
from ..sources.io import export_csv, require_dataset, row_counts, scan_csv, scan_json, scan_parquet
from .published import publish, published_counts, require_tables, write_table

log = logging.getLogger(__name__)

STAGED_SOURCES = ("stg_flights", "stg_airports", "stg_aircraft")
TRANSFORM_OUTPUTS = ("fact_flights", "airline_summary", "route_summary", "airport_summary")
# Published table name of each transform output.
PUBLISHED_NAMES = {
    "fact_flights": "fact_flights",
    "airline_summary": "dim_airline",
    "route_summary": "dim_route",
    "airport_summary": "dim_airport",
}
STAGES = ("extract", "transform", "load")


def _mark_done(spark: SparkSession, folder: str, stage: str, run: str) -> None:
    spark.range(1, numPartitions=1).select(F.lit(run).alias("run")).write.mode("overwrite").json(f"{folder}/_stages/{stage}")


def _clear_markers(spark: SparkSession, folder: str, *stages: str) -> None:
    # An empty marker dataset means "not complete": overwrite it before rewriting outputs.
    for stage in stages:
        spark.range(0).select(F.lit("").alias("run")).write.mode("overwrite").json(f"{folder}/_stages/{stage}")


def completed_run(spark: SparkSession, folder: str, stage: str) -> str | None:
    """Id of the run in which ``stage`` completed into ``folder``, or None."""
    try:
        found = spark.read.schema("run string").json(f"{folder}/_stages/{stage}").first()
    except AnalysisException:
        return None
    return found["run"] if found else None


def stage_done(spark: SparkSession, staging: str, stage: str, target: str) -> bool:
    """True when ``stage`` is complete; loading counts for one target and the data transformed last."""
    if stage != "load":
        return completed_run(spark, staging, stage) is not None
    transformed = completed_run(spark, staging, "transform")
    return transformed is not None and completed_run(spark, target, "load") == transformed


def extract_stage(spark: SparkSession, flights_csv: str, airports_json: str, aircraft_parquet: str, staging: str,
                  flights_schema: str | None = None) -> DataFrame:
    """Stage the three sources unchanged; return their row counts as read back.

    Flight column types are inferred unless ``flights_schema`` declares them.
    """
    _clear_markers(spark, staging, "extract", "transform")
    sources = {
        "stg_flights": scan_csv(spark, flights_csv, schema=flights_schema),
        "stg_airports": scan_json(spark, airports_json),
        "stg_aircraft": scan_parquet(spark, aircraft_parquet),
    }
    run_concurrently({
        name: (lambda n=name, d=df: d.write.mode("overwrite").parquet(f"{staging}/{n}")) for name, df in sources.items()
    })
    _mark_done(spark, staging, "extract", uuid.uuid4().hex)
    return row_counts({n: spark.read.parquet(f"{staging}/{n}") for n in STAGED_SOURCES})


def transform_stage(spark: SparkSession, staging: str) -> DataFrame:
    """Build and write the strict fact and summaries; return their row counts."""
    staged = {n: require_dataset(spark, f"{staging}/{n}", n) for n in STAGED_SOURCES}
    found = resolve_staged_flights(staged["stg_flights"].columns)
    _clear_markers(spark, staging, "transform")
    fact = fact_flights_staged(staged["stg_flights"], staged["stg_airports"])
    fact.write.mode("overwrite").parquet(f"{staging}/fact_flights")
    stored = spark.read.parquet(f"{staging}/fact_flights")
    summaries = {
        "airline_summary": airline_summary_staged(stored, found["duration"]),
        "route_summary": route_summary_staged(stored),
        "airport_summary": airport_summary_staged(stored),
    }
    run_concurrently({
        name: (lambda n=name, d=df: d.write.mode("overwrite").parquet(f"{staging}/{n}")) for name, df in summaries.items()
    })
    _mark_done(spark, staging, "transform", uuid.uuid4().hex)
    return row_counts({n: spark.read.parquet(f"{staging}/{n}") for n in TRANSFORM_OUTPUTS})


def load_stage(spark: SparkSession, staging: str, target: str) -> DataFrame:
    """Publish the transform outputs under their table names and export them as CSV."""
    outputs = {n: require_dataset(spark, f"{staging}/{n}", n) for n in TRANSFORM_OUTPUTS}
    run = completed_run(spark, staging, "transform") or uuid.uuid4().hex
    _clear_markers(spark, target, "load")

    stored = run_concurrently({
        PUBLISHED_NAMES[n]: (lambda t=PUBLISHED_NAMES[n], d=df: write_table(d, target, t)) for n, df in outputs.items()
    })
    tables = publish(spark, target, stored, replace_all=True)
    run_concurrently({t: (lambda t=t, d=df: export_csv(d, f"{target}/exports/{t}.csv")) for t, df in tables.items()})
    _mark_done(spark, target, "load", run)
    return published_counts(spark, stored)


def run_staged(
    spark: SparkSession,
    flights_csv: str,
    airports_json: str,
    aircraft_parquet: str,
    staging: str,
    target: str,
    resume: bool = False,
    stop_after: str | None = None,
    flights_schema: str | None = None,
) -> DataFrame | None:
    """Run the three stages in order; return (table_name, row_count) of every written table.

    With ``resume`` stages whose completion marker exists are skipped, so a
    run stopped between stages continues from the files already written.
    ``stop_after`` ends the run after the named stage (returns None).
    """
    for stage in STAGES:
        if resume and stage_done(spark, staging, stage, target):
            log.info("stage %s already complete; skipped", stage)
        elif stage == "extract":
            extract_stage(spark, flights_csv, airports_json, aircraft_parquet, staging, flights_schema)
        elif stage == "transform":
            transform_stage(spark, staging)
        else:
            load_stage(spark, staging, target)
        if stage == stop_after:
            return None
    staged = {n: spark.read.parquet(f"{staging}/{n}") for n in STAGED_SOURCES}
    published = require_tables(spark, target, *PUBLISHED_NAMES.values())
    return row_counts(staged).unionByName(published_counts(spark, published))
