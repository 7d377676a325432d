"""The lenient load of a folder whose flights files have different layouts.

Files are grouped by their header, and each group gets its own column mapping. Types are
declared for the columns of both known layouts and are text for all others, so the result
depends neither on the order of the files nor on how rows are spread over them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.fact import fact_flights
from ..profiles import MissingColumnsError, Resolution, resolve_adaptive_flights
from ..sources.io import CSV_OPTIONS, files_by_header, scan_csv, scan_json, scan_parquet
from ..sources.schemas import CAUSES_SCHEMA, FLIGHTS_SCHEMA
from .adaptive import PUBLISHED_TABLES, land_raw_tables, publish_fact, record_fallbacks
from .published import published_counts, read_stored


def scan_flight_files(spark: SparkSession, folder: str) -> list[tuple[DataFrame, Resolution]]:
    """The flights of each layout found in ``folder`` with their column mapping.

    Raises MissingColumnsError naming a file and all required columns that it lacks.
    """
    types = {f.name: f.dataType for ddl in (CAUSES_SCHEMA, FLIGHTS_SCHEMA) for f in StructType.fromDDL(ddl)}
    found = []
    for files in files_by_header(spark, folder).values():
        columns = spark.read.options(**CSV_OPTIONS).csv(files[0]).columns
        try:
            resolution = resolve_adaptive_flights(columns)
        except MissingColumnsError as error:
            raise MissingColumnsError(files[0], error.missing) from error
        schema = StructType([StructField(name, types.get(name, StringType())) for name in columns])
        found.append((scan_csv(spark, files, schema=schema), resolution))
    return found


def run_mixed(spark: SparkSession, flights_folder: str, airports_json: str, aircraft_parquet: str, target: str) -> DataFrame:
    """Load all flights files of a folder into one fact; return (table_name, row_count) of the published tables.

    flight_id is text, as one of the layouts has none and takes its first column. All files are
    checked before anything is written.
    """
    layouts = scan_flight_files(spark, flights_folder)
    if not layouts:
        raise FileNotFoundError(f"no flights files in {flights_folder}")
    others = land_raw_tables(spark, {"raw_airports": scan_json(spark, airports_json), "raw_aircrafts": scan_parquet(spark, aircraft_parquet)}, target)
    airports = read_stored(spark, target, "raw_airports", others["raw_airports"])
    facts = [fact_flights(flights, airports, resolution=resolution) for flights, resolution in layouts]
    fact = reduce(DataFrame.unionByName, [f.withColumn("flight_id", F.col("flight_id").cast("string")) for f in facts])
    stored = publish_fact(spark, fact, target, others)
    notes = [f"{', '.join(flights.columns[:3])}, ...: {note}" for flights, resolution in layouts for note in resolution.fallbacks]
    record_fallbacks(spark, notes, target)
    return published_counts(spark, {name: stored[name] for name in PUBLISHED_TABLES})
