"""Readers and writers for the formats the load jobs exchange.

CSV is written and read with options chosen so text survives a round trip:
quotes are escaped by doubling, leading and trailing spaces are kept, NULL is
an empty field and the text ``NA`` stays text. A CSV file is read by many tasks, unless a
text in it holds a line break; then one task reads it whole. Timestamps are
written as ``yyyy-MM-dd HH:mm:ss``. Exports are directories of part files of bounded
length, written and read in parallel.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from .schemas import AIRPORTS_SCHEMA, FLIGHTS_SCHEMA

log = logging.getLogger(__name__)

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Options shared by CSV writes and reads so values survive a round trip.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "nanValue": "NaN",
    "timestampNTZFormat": TIMESTAMP_TEXT_FORMAT,
    "timestampFormat": TIMESTAMP_TEXT_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


# Rows in one exported file; each file is read by one task.
EXPORT_FILE_ROWS = 1_000_000


def has_open_quote(line: Column) -> Column:
    """True for a line with an odd number of quotes: a quoted text starts there and goes on in the next line."""
    return (F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2 == 1


def text_spans_lines(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether any text in the CSV files holds a line break, so that they can't be read in pieces; one look at all lines."""
    return not spark.read.text(path).where(has_open_quote(F.col("value"))).isEmpty()


def scan_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None, **options) -> DataFrame:
    """Read header CSV. With a schema no inference pass runs; otherwise types are inferred.

    Inferred times are zone-less: they keep the clock time that is written. Large files are
    split among tasks if no text in them holds a line break.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", text_spans_lines(spark, path)).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
        return reader.csv(path)
    found = reader.option("inferSchema", "true").csv(path).schema
    zoneless = [StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType) for f in found]
    return reader.schema(StructType(zoneless)).csv(path)


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files under ``path``, grouped by their first line."""
    # Lines of a file's first piece are read in order by one task, so the smallest number is the first line's.
    lines = spark.read.text(path).where("value <> ''").select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("number")
    )
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "number").alias("header"))
    found: dict[str, list[str]] = {}
    for file, header in sorted(first.collect()):
        found.setdefault(header, []).append(file)
    return found


def json_is_array(spark: SparkSession, path: str) -> bool:
    """True when the first non-blank character of the JSON text is ``[``.

    Only the leading lines are scanned: the limit stops the read at the
    first non-blank line, of which one character is fetched.
    """
    first = (
        spark.read.text(path)
        .select(F.substring(F.regexp_replace("value", r"^[\s\uFEFF]+", ""), 1, 1).alias("v"))
        .where(F.col("v") != "")
        .limit(1)
        .collect()
    )
    return bool(first) and first[0]["v"].startswith("[")


def scan_json(spark: SparkSession, path: str, multiline: bool | None = None, schema: StructType | None = None) -> DataFrame:
    """Read JSON given as one array (multi-line) or as one object per line.

    When ``multiline`` is None the layout is detected from the first
    non-blank character. Spark orders inferred fields by name, so callers
    select columns by name.
    """
    if multiline is None:
        multiline = json_is_array(spark, path)
    reader = spark.read.option("multiLine", "true" if multiline else "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def require_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet dataset, raising FileNotFoundError naming it when it is missing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise FileNotFoundError(f"missing dataset {name!r} at {path}") from exc
        raise


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed dataset (with a _SUCCESS marker) exists at ``path``."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def export_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV dataset of part files, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", EXPORT_FILE_ROWS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export back with its declared schema; a missing export is an error."""
    try:
        return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"missing export at {path}") from exc


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, as one job over all of them."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _schema_fields(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def read_airports_json(spark: SparkSession, path: str) -> DataFrame:
    """The airport list from JSON in either layout, as the canonical typed columns."""
    df = scan_json(spark, path)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in _schema_fields(AIRPORTS_SCHEMA)])


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """The canonical flights download from header CSV with its declared schema (no inference pass)."""
    return scan_csv(spark, path, schema=FLIGHTS_SCHEMA)
