"""Report datasets over the outputs of a finished load.

Reports read either the CSV exports (with their declared schemas, never
inferred) or the published Parquet tables; both profiles publish the same
four table names, so the reports work on either run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.reports import carrier_report, carrier_report_frames, dashboard_figures
from ..operators.totals import flight_totals
from ..session import new_work_dir
from ..sources.io import read_export
from ..sources.schemas import DIM_AIRLINE_SCHEMA, DIM_AIRPORT_SCHEMA, DIM_ROUTE_SCHEMA, FACT_SCHEMA
from .published import open_published

EXPORT_SCHEMAS = {
    "fact_flights": FACT_SCHEMA,
    "dim_airline": DIM_AIRLINE_SCHEMA,
    "dim_route": DIM_ROUTE_SCHEMA,
    "dim_airport": DIM_AIRPORT_SCHEMA,
}


def load_exports(spark: SparkSession, exports_dir: str, persist: bool = False) -> dict[str, DataFrame]:
    """The four lenient exports read back with their schemas; a missing one is an error.

    With ``persist`` each table is cached for repeated report requests.
    """
    tables = {name: read_export(spark, f"{exports_dir}/{name}.csv", ddl) for name, ddl in EXPORT_SCHEMAS.items()}
    if persist:
        tables = {name: df.persist() for name, df in tables.items()}
    return tables


def load_published(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The four published tables of a load target (either profile)."""
    return open_published(spark, target, *EXPORT_SCHEMAS)


def report(tables: dict[str, DataFrame], carrier: str | None = None) -> DataFrame:
    """The carrier dashboard over loaded tables, as one long table.

    The fact is read once, into totals kept in a work folder; top lists come from the
    loaded summaries.
    """
    spark = tables["fact_flights"].sparkSession
    path = new_work_dir(spark, "report-totals")
    flight_totals(tables["fact_flights"]).write.parquet(path)
    return carrier_report(
        carrier_report_frames(
            spark.read.parquet(path), tables["dim_airline"], tables["dim_route"], tables["dim_airport"], carrier
        )
    )


def report_from_exports(spark: SparkSession, exports_dir: str, carrier: str | None = None) -> DataFrame:
    """The dashboard's main figures from the four exported CSV datasets alone."""
    return dashboard_figures(report(load_exports(spark, exports_dir), carrier))
