"""The lenient fact stored partitioned by departure year and month.

A one-month read names the partition columns in its filter, so Spark prunes
the listing to that month's folder and reads no other file. Rows without a
parsed departure time land in the ``__HIVE_DEFAULT_PARTITION__`` folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fact import FACT_COLUMNS

PARTITION_COLUMNS = ("flight_year", "flight_month")
# Upper bound on rows per output file, so no single file grows without limit.
MAX_ROWS_PER_FILE = 5_000_000


def write_fact_by_month(
    fact: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE, files: dict[tuple[int | None, int | None], int] | None = None
) -> None:
    """Write the fact as a dataset partitioned by flight_year and flight_month.

    Rows of a month are brought together first, so each month gets few files. The
    rebalance hint lets adaptive execution split a month that holds a large share of all
    flights over several tasks, and put small months into one. With ``files``, each month gets
    at most the number of files given for it, or one, whatever the number of rows.
    """
    if files is None:
        together = fact.hint("rebalance", *PARTITION_COLUMNS)
    else:
        count = F.lit(1)
        for (year, month), number in files.items():
            if number > 1:
                own = F.col("flight_year").eqNullSafe(F.lit(year)) & F.col("flight_month").eqNullSafe(F.lit(month))
                count = F.when(own, number).otherwise(count)
        together = fact.repartition(*PARTITION_COLUMNS, F.pmod(F.xxhash64(*fact.columns), count))
        max_rows_per_file = 0
    (
        together.write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_fact_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """The fact rows of one month, read through partition pruning, in fact column order."""
    rows = spark.read.parquet(path).where((F.col("flight_year") == year) & (F.col("flight_month") == month))
    return rows.select(*FACT_COLUMNS)
