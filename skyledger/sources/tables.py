"""Access to the source tables of a data folder.

A data folder holds one Parquet dataset per table, named ``{table}.parquet``:
``flights``, ``flight_causes``, ``airports``, ``aircraft`` and
``flight_updates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("flights", "flight_causes", "airports", "aircraft", "flight_updates")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
