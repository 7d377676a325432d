"""Data-quality checks on the raw sources.

Every check is an aggregation or a join against a small, size-checked key
set. Where a check reports per key, the flights are aggregated first and the
join runs on the aggregate, so the lookup never sees the big table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import lenient_timestamp, strict_timestamp
from ..session import fits_broadcast
from ..sources.schemas import SOURCE_COLUMNS
from .fact import lenient_timestamp_sql, strict_timestamp_sql

# Quarantine reasons, in the order they are listed on a row.
QUARANTINE_REASONS = (
    "missing_id",
    "missing_carrier",
    "unknown_departure",
    "unknown_arrival",
    "bad_departure_time",
    "negative_revenue",
)

# Fleet register issues.
FLEET_ISSUES = ("repeated_registration", "missing_operator", "unknown_status", "age_mismatch")


def _known_codes(airports: DataFrame, key: str = "iata_code") -> DataFrame:
    """Distinct airport codes, broadcast when the airport list itself passes the
    size check (the distinct codes are never more than its rows)."""
    codes = airports.select(F.col(key).alias("_code")).distinct()
    return F.broadcast(codes) if fits_broadcast(airports) else codes


def quarantine_reasons(flights: DataFrame, airports: DataFrame, departure: str | None = None) -> DataFrame:
    """Every flights row with a ``reasons`` array of the checks it fails (may be empty).

    ``departure`` names a column that already holds the parsed departure time.
    """
    codes = _known_codes(airports)
    dep = codes.select(F.col("_code").alias("_dep_code"), F.lit(True).alias("_dep_ok"))
    arr = codes.select(F.col("_code").alias("_arr_code"), F.lit(True).alias("_arr_ok"))
    src_cols = flights.columns
    types = {f.name: f.dataType for f in flights.schema.fields}
    j = flights.join(dep, F.col("departure_airport") == F.col("_dep_code"), "left")
    j = j.join(arr, F.col("arrival_airport") == F.col("_arr_code"), "left")
    ts = F.col(departure) if departure else lenient_timestamp(F.col("scheduled_departure"), types["scheduled_departure"])
    checks = [
        F.col("flight_id").isNull(),
        F.col("airline_code").isNull(),
        F.col("_dep_ok").isNull(),
        F.col("_arr_ok").isNull(),
        ts.isNull(),
        F.coalesce(F.col("ticket_revenue_usd") < 0, F.lit(False)),
    ]
    flagged = F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, QUARANTINE_REASONS)])
    reasons = F.filter(flagged, lambda x: x.isNotNull())
    return j.select(*src_cols, reasons.alias("reasons"))


def flights_exact_dedup(flights: DataFrame) -> DataFrame:
    """One row per distinct flights row (NULL = NULL, NaN = NaN) with its number of copies."""
    return flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("copies"))


def flight_id_conflicts(flights: DataFrame) -> DataFrame:
    """Flight ids carried by two or more distinct rows; exact repeats alone don't count.

    Distinct rows are formed first (shuffled by the whole row, so even an id
    carried by a large share of rows spreads over many tasks), then counted
    per id with a map-side partial count.
    """
    distinct_rows = flights_exact_dedup(flights.where(F.col("flight_id").isNotNull()))
    return (
        distinct_rows.groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("total_rows"))
        .where(F.col("versions") >= 2)
    )


def unknown_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """(role, code) pairs of flight codes with no exact airport match, with row counts
    and whether trimming and upper-casing would fix them."""
    roles = flights.select(
        F.inline(
            F.array(
                F.struct(F.lit("departure").alias("role"), F.col("departure_airport").alias("code")),
                F.struct(F.lit("arrival").alias("role"), F.col("arrival_airport").alias("code")),
            )
        )
    ).where(F.col("code").isNotNull())
    counted = roles.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))
    codes = _known_codes(airports)
    unknown = counted.join(codes, counted["code"] == codes["_code"], "left_anti")
    fix = codes.select(F.col("_code").alias("_fix"), F.lit(True).alias("_fixable"))
    out = unknown.join(fix, F.upper(F.trim(unknown["code"])) == fix["_fix"], "left")
    return out.select("role", "code", "flights", F.coalesce(F.col("_fixable"), F.lit(False)).alias("fixable"))


def airport_code_duplicates(airports: DataFrame) -> DataFrame:
    """Airport codes listed more than once, with listings and distinct names."""
    return (
        airports.groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("airport_name").alias("distinct_names"))
        .where(F.col("listings") >= 2)
    )


def departure_time_audit(flights: DataFrame) -> DataFrame:
    """Flight rows per combination of lenient and strict parse success."""
    dtype = flights.schema["scheduled_departure"].dataType
    c = F.col("scheduled_departure")
    return flights.groupBy(
        lenient_timestamp(c, dtype).isNotNull().alias("lenient_parsed"),
        strict_timestamp(c, dtype).isNotNull().alias("strict_parsed"),
    ).agg(F.count(F.lit(1)).alias("flights"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of one table.

    One small aggregation per column, all in one job: each reads only its own
    column from the columnar source and de-duplicates values with a map-side
    partial step before they are shuffled, so a value repeated on many rows
    costs one partial row per task. (A single aggregation with several
    distinct counts would expand every row once per column instead.)
    """
    parts = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                (F.count(F.lit(1)) - F.count(c)).alias("null_count"),
                F.countDistinct(c).cast("bigint").alias("distinct_count"),
            ).select(
                F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"),
                "row_count", "null_count", "distinct_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """column_profile of several tables, stacked."""
    parts = [column_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def carrier_code_variants(flights: DataFrame) -> DataFrame:
    """Carrier spellings grouped by their trimmed, upper-cased form."""
    return (
        flights.where(F.col("airline_code").isNotNull())
        .groupBy(F.upper(F.trim("airline_code")).alias("normalized_code"))
        .agg(F.countDistinct("airline_code").alias("spellings"), F.count(F.lit(1)).alias("flights"))
    )


def fleet_register_audit(aircraft: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """(issue, registration) pairs with the number of fleet rows having the issue.

    One aggregation by registration computes all four counts; the result is
    unpivoted and rows with no issue are dropped.
    """
    per_reg = aircraft.groupBy("registration").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("airline_code").isNull().cast("long")).alias("_missing"),
        F.sum(F.col("is_active").isNull().cast("long")).alias("_unknown"),
        F.sum(
            F.coalesce(
                (F.col("year_manufactured") + F.col("age_years")) != F.lit(as_of_year), F.lit(False)
            ).cast("long")
        ).alias("_mismatch"),
    )
    issues = F.array(
        F.struct(F.lit("repeated_registration").alias("issue"),
                 F.when(F.col("_rows") >= 2, F.col("_rows")).otherwise(F.lit(0)).alias("rows")),
        F.struct(F.lit("missing_operator").alias("issue"), F.col("_missing").alias("rows")),
        F.struct(F.lit("unknown_status").alias("issue"), F.col("_unknown").alias("rows")),
        F.struct(F.lit("age_mismatch").alias("issue"), F.col("_mismatch").alias("rows")),
    )
    return (
        per_reg.select("registration", F.inline(issues))
        .where(F.col("rows") > 0)
        .select("issue", "registration", F.col("rows").cast("bigint").alias("rows"))
    )


# Reference SQL (DuckDB dialect) for the quality checks.
FLIGHTS_QUARANTINE_SQL = f"""
WITH codes AS (SELECT DISTINCT iata_code FROM airports),
tagged AS (
    SELECT *, list_filter([
        CASE WHEN flight_id IS NULL THEN 'missing_id' END,
        CASE WHEN airline_code IS NULL THEN 'missing_carrier' END,
        CASE WHEN departure_airport IS NULL OR departure_airport NOT IN (SELECT iata_code FROM codes)
             THEN 'unknown_departure' END,
        CASE WHEN arrival_airport IS NULL OR arrival_airport NOT IN (SELECT iata_code FROM codes)
             THEN 'unknown_arrival' END,
        CASE WHEN ({lenient_timestamp_sql('scheduled_departure')}) IS NULL THEN 'bad_departure_time' END,
        CASE WHEN ticket_revenue_usd < 0 THEN 'negative_revenue' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM flights
)
SELECT * FROM tagged WHERE len(reasons) > 0
"""

DEPARTURE_TIME_AUDIT_SQL = f"""
SELECT coalesce(({lenient_timestamp_sql('scheduled_departure')}) IS NOT NULL, false) AS lenient_parsed,
       coalesce(({strict_timestamp_sql('scheduled_departure')}) IS NOT NULL, false) AS strict_parsed,
       count(*) AS flights
FROM flights GROUP BY ALL
"""

FLIGHTS_EXACT_DEDUP_SQL = """
SELECT *, count(*) AS copies FROM flights GROUP BY ALL
"""

FLIGHT_ID_CONFLICTS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM flights WHERE flight_id IS NOT NULL GROUP BY ALL)
SELECT flight_id, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS total_rows
FROM d GROUP BY flight_id HAVING count(*) >= 2
"""

UNKNOWN_AIRPORT_CODES_SQL = """
WITH codes AS (SELECT DISTINCT iata_code FROM airports),
roles AS (
    SELECT 'departure' AS role, departure_airport AS code FROM flights WHERE departure_airport IS NOT NULL
    UNION ALL
    SELECT 'arrival' AS role, arrival_airport AS code FROM flights WHERE arrival_airport IS NOT NULL
)
SELECT role, code, count(*) AS flights,
       upper(trim(code)) IN (SELECT iata_code FROM codes) AS fixable
FROM roles WHERE code NOT IN (SELECT iata_code FROM codes)
GROUP BY role, code
"""

AIRPORT_CODE_DUPLICATES_SQL = """
SELECT iata_code, count(*) AS listings, count(DISTINCT airport_name) AS distinct_names
FROM airports GROUP BY iata_code HAVING count(*) >= 2
"""

CARRIER_CODE_VARIANTS_SQL = """
SELECT upper(trim(airline_code)) AS normalized_code, count(DISTINCT airline_code) AS spellings,
       count(*) AS flights
FROM flights WHERE airline_code IS NOT NULL GROUP BY 1
"""

FLEET_REGISTER_AUDIT_SQL = """
WITH r AS (
    SELECT registration, count(*) AS n,
           count(*) FILTER (WHERE airline_code IS NULL) AS missing,
           count(*) FILTER (WHERE is_active IS NULL) AS unknown,
           count(*) FILTER (WHERE year_manufactured + age_years <> 2025) AS mismatch
    FROM aircraft GROUP BY registration
)
SELECT issue, registration, CAST(rows AS BIGINT) AS rows FROM (
    SELECT 'repeated_registration' AS issue, registration, CASE WHEN n >= 2 THEN n ELSE 0 END AS rows FROM r
    UNION ALL SELECT 'missing_operator', registration, missing FROM r
    UNION ALL SELECT 'unknown_status', registration, unknown FROM r
    UNION ALL SELECT 'age_mismatch', registration, mismatch FROM r
) WHERE rows > 0
"""


def _column_profile_sql(columns: dict[str, tuple[str, ...]]) -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f'count(*) - count("{c}") AS null_count, count(DISTINCT "{c}") AS distinct_count FROM {t}'
        for t, cols in columns.items() for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _column_profile_sql(SOURCE_COLUMNS)
