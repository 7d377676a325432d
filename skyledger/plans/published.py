"""Tables published in a target folder, which readers can use while they are being replaced.

Data is only ever written to new folders. What makes up each table is stated by a record,
one line per table in ``_published``; adding the next record is what publishes tables, all
of them at the same moment. A run that fails before leaves every table as it was.

Spark's catalog serves the tables. Each state of a table is a catalog table of its own in
a database that belongs to the target, with a partition per month where the table is
stored by month. It never changes, so a reader keeps what it has opened. Views with the
plain table names, in the session's current database, lead to the state opened or
published last. An application with an empty catalog gets all of this from the record.

Writers of one target must run one after another.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .partitions import PARTITION_COLUMNS, write_fact_by_month

_RECORD = (
    "version long, table_name string, columns string, by_month boolean, batches array<string>, "
    "parts array<struct<folder: string, rows: long, flight_year: int, flight_month: int>>"
)

#: Folders that this process has written; only these may ever be deleted.
written_folders: set[str] = set()


class Part(NamedTuple):
    """A folder of data files, relative to the target; by month, the rows of one month."""

    folder: str
    rows: int
    flight_year: int | None = None
    flight_month: int | None = None


class Stored(NamedTuple):
    """What makes up one state of a table: its columns (as DDL), folders, and the batches appended to it."""

    columns: str
    by_month: bool
    parts: tuple[Part, ...]
    batches: tuple[str, ...] = ()

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _new_folder(target: str, name: str) -> str:
    folder = f"tables/{name}/{uuid.uuid4().hex[:12]}"
    written_folders.add(f"{target}/{folder}")
    return folder


def write_table(df: DataFrame, target: str, name: str) -> Stored:
    """Write a table to a new folder."""
    folder = _new_folder(target, name)
    df.write.parquet(f"{target}/{folder}")
    # Counting reads the files' footers only. An Observation would count while writing, but
    # once a session has used one, models trained in it can't be sent to tasks any more.
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{target}/{folder}").count()
    return Stored(_columns(df), False, (Part(folder, rows),))


def write_by_month(df: DataFrame, target: str, name: str, **options) -> Stored:
    """Write a table with flight_year and flight_month to a new folder, with a part for each month.

    ``options`` are those of ``write_fact_by_month``.
    """
    folder = _new_folder(target, name)
    write_fact_by_month(df, f"{target}/{folder}", **options)
    # Counting by partition reads the files' footers only.
    months = df.sparkSession.read.schema(df.schema).parquet(f"{target}/{folder}").groupBy(*PARTITION_COLUMNS).count().collect()
    path = lambda row: "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in PARTITION_COLUMNS)
    return Stored(_columns(df), True, tuple(Part(f"{folder}/{path(m)}", m["count"], m[0], m[1]) for m in months))


def _register(spark: SparkSession, target: str, name: str, stored: Stored) -> str:
    """Make sure the catalog has this state of a table; return the SELECT that reads it."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()[:16]
    location = lambda folder: "LOCATION '" + f"{target}/{folder}".replace("\\", "\\\\").replace("'", "\\'") + "'"
    database = f"published_{digest(target)}"
    table = f"{database}.{name}_{digest(repr(stored))}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if stored.by_month:
        keys = ", ".join(PARTITION_COLUMNS)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({stored.columns}, _part INT) USING parquet "
                  f"PARTITIONED BY ({keys}, _part) {location(f'tables/{name}')}")
        value = lambda number: "NULL" if number is None else number
        months = [
            f"PARTITION (flight_year={value(part.flight_year)}, flight_month={value(part.flight_month)}, _part={number}) {location(part.folder)}"
            for number, part in enumerate(stored.parts)
        ]
        if months:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(months)}")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({stored.columns}) USING parquet {location(stored.parts[0].folder)}")
    return f"SELECT {', '.join(f'`{c}`' for c in StructType.fromDDL(stored.columns).names)} FROM {table}"


def read_stored(spark: SparkSession, target: str, name: str, stored: Stored) -> DataFrame:
    """One state of a table, published or not."""
    return spark.sql(_register(spark, target, name, stored))


def newest_record(spark: SparkSession, target: str) -> tuple[int, dict[str, Stored]]:
    """Version and tables of the last publication; 0 and nothing if there was none."""
    try:
        records = spark.read.schema(_RECORD).json(f"{target}/_published")
    except AnalysisException:
        return 0, {}
    rows = records.where(F.col("version") == records.agg(F.max("version")).scalar()).collect()
    tables = {
        r["table_name"]: Stored(r["columns"], r["by_month"], tuple(Part(*part) for part in r["parts"]), tuple(r["batches"])) for r in rows
    }
    return max((r["version"] for r in rows), default=0), tables


def require_tables(spark: SparkSession, target: str, *names: str) -> dict[str, Stored]:
    """The tables last published in ``target``; FileNotFoundError names the first of ``names`` that is missing."""
    _, tables = newest_record(spark, target)
    for name in names:
        if name not in tables:
            raise FileNotFoundError(f"no table {name!r} was published in {target}")
    return tables


def publish(spark: SparkSession, target: str, tables: dict[str, Stored], replace_all: bool = False) -> dict[str, DataFrame]:
    """Make ``tables`` the published ones and return them opened; others stay unless ``replace_all``."""
    version, before = newest_record(spark, target)
    now = tables if replace_all else {**before, **tables}
    rows = [(version + 1, name, s.columns, s.by_month, list(s.batches), [tuple(p) for p in s.parts]) for name, s in now.items()]
    spark.createDataFrame(rows, _RECORD).coalesce(1).write.mode("append").json(f"{target}/_published")
    return {name: _open(spark, target, name, stored) for name, stored in tables.items()}


def _open(spark: SparkSession, target: str, name: str, stored: Stored) -> DataFrame:
    query = _register(spark, target, name, stored)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.sql(query)


def open_published(spark: SparkSession, target: str, *names: str) -> dict[str, DataFrame]:
    """The named tables as last published in ``target``, all of the same moment; also by an application that didn't write them."""
    tables = require_tables(spark, target, *names)
    return {name: _open(spark, target, name, tables[name]) for name in names}


def published_counts(spark: SparkSession, tables: dict[str, Stored]) -> DataFrame:
    """One (table_name, row_count) row per table, from the counts taken when they were written."""
    return spark.createDataFrame([(name, stored.rows) for name, stored in tables.items()], "table_name string, row_count long")
