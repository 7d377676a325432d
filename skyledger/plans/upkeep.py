"""Housekeeping of published tables: merge small files, and find or delete what no table uses.

Appended batches leave small files. Where a month of a table, or a table that isn't stored by
month, has more files than its size calls for, its rows are written again as full files, and
then published. Nothing that readers see changes, and a run that fails leaves the tables as
they were.

Folders that no table uses any more are deleted only if this process wrote them. Those of
earlier runs are listed by ``unused_folders``, for whoever owns the storage to delete.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .adaptive import PUBLISHED_TABLES
from .published import Stored, newest_record, publish, read_stored, require_tables, write_by_month, write_table, written_folders

#: Size of a full data file.
FILE_BYTES = 256 * 2**20


def stored_files(spark: SparkSession, target: str) -> dict[str, list[tuple[str, int]]]:
    """Folder (relative to the target) and size of each data file under ``tables``, by table. Only the listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        listed = files.load(f"{target}/tables").select("path", "length").collect()
    except AnalysisException:
        return {}
    found = defaultdict(list)
    for path, size in listed:
        folder = path[path.rindex("/tables/") + 1 : path.rindex("/")]
        found[folder.split("/")[1]].append((folder, size))
    return dict(found)


def unused_folders(spark: SparkSession, target: str) -> list[str]:
    """Folders with data files that no published table uses, relative to the target."""
    used = {part.folder for stored in newest_record(spark, target)[1].values() for part in stored.parts}
    return sorted({folder for files in stored_files(spark, target).values() for folder, _ in files} - used)


def _merge_files(spark: SparkSession, target: str, name: str, stored: Stored, files: list[tuple[str, int]], file_bytes: int) -> Stored:
    """The table with the parts written again that have too many files; itself if there are none."""
    folders, months = defaultdict(list), defaultdict(list)
    for folder, size in files:
        folders[folder].append(size)
    for part in stored.parts:
        months[part.flight_year, part.flight_month] += folders[part.folder]
    full = {month: max(1, -(-sum(sizes) // file_bytes)) for month, sizes in months.items() if sizes}
    crowded = {month: number for month, number in full.items() if len(months[month]) > number}
    if not crowded:
        return stored
    small = tuple(p for p in stored.parts if (p.flight_year, p.flight_month) in crowded)
    rows = read_stored(spark, target, name, stored._replace(parts=small))
    if stored.by_month:
        merged = write_by_month(rows, target, name, files=crowded)
    else:
        merged = write_table(rows.repartition(crowded[None, None]), target, name)
    return stored._replace(parts=tuple(p for p in stored.parts if p not in small) + merged.parts)


def _delete_own(spark: SparkSession, target: str) -> None:
    """Delete the folders under ``target`` that this process wrote and no table uses."""
    used = {part.folder for stored in newest_record(spark, target)[1].values() for part in stored.parts}
    paths = spark._jvm.org.apache.hadoop.fs.Path
    for folder in [f for f in written_folders if f.startswith(f"{target}/tables/")]:
        if not any(f"{target}/{part}".startswith(folder) for part in used):
            paths(folder).getFileSystem(spark._jsc.hadoopConfiguration()).delete(paths(folder), True)
            written_folders.remove(folder)


def tidy_tables(spark: SparkSession, target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files of the published tables and delete superseded folders of this process.

    Returns a row for fact_flights, dim_airline, dim_route and dim_airport: table_name,
    row_count, and files_before and files_after, the data files stored for it, unused ones
    included. Run it when no reader still uses tables that it opened before the last publication.
    """
    tables = require_tables(spark, target, *PUBLISHED_TABLES)
    before = stored_files(spark, target)
    merged = {name: _merge_files(spark, target, name, stored, before.get(name, []), file_bytes) for name, stored in tables.items()}
    changed = {name: stored for name, stored in merged.items() if stored != tables[name]}
    if changed:
        publish(spark, target, changed)
    _delete_own(spark, target)
    after = stored_files(spark, target)
    rows = [(name, merged[name].rows, len(before.get(name, [])), len(after.get(name, []))) for name in PUBLISHED_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count long, files_before long, files_after long")
