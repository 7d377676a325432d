"""The flight fact table, under the lenient (adaptive) and strict (staged) profiles.

Both builds are one narrow projection of the flights scan followed by two
size-checked broadcast lookups of the airport list, so they run without any
shuffle and scale with the flights table alone. The strict build also needs
one global mean of revenue, computed as a scalar subquery (a separate small
aggregation job), never with an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import lenient_timestamp, safe_double, strict_timestamp, time_parts
from ..functions.classify import delay_category_lenient, delay_category_strict, revenue_tier
from ..functions.measures import (
    drop_null_ids,
    fill_zero_measures,
    impute_passengers,
    impute_revenue,
    reported_delay,
    total_delay,
)
from ..profiles import (
    ADAPTIVE_AIRPORT_FIELDS,
    STAGED_AIRPORT_FIELDS,
    Resolution,
    resolve_adaptive_airport_key,
    resolve_adaptive_flights,
    resolve_staged_airport_key,
    resolve_staged_flights,
)
from .lookup import join_both_airports

# Column order of the lenient fact.
FACT_COLUMNS = (
    "flight_id",
    "airline_code",
    "flight_number",
    "departure_airport",
    "arrival_airport",
    "delay_minutes",
    "passengers_boarded",
    "ticket_revenue_usd",
    "distance_km",
    "dep_timestamp",
    "flight_year",
    "flight_month",
    "departure_hour",
    "delay_category",
    "dep_city",
    "dep_country",
    "arr_city",
    "arr_country",
)

# Revenue tier threshold of the strict fact, as a multiple of mean revenue.
REVENUE_TIER_FACTOR = 1.5


def adaptive_flight_columns(flights: DataFrame, res: Resolution, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical lenient columns of each flight row, before the airport lookups, and the source columns in ``keep``."""
    types = {f.name: f.dataType for f in flights.schema.fields}

    def typed(name):
        actual = next((c for c in types if c.lower() == name.lower()), name)
        return F.col(f"`{actual}`"), types.get(actual)

    cols = {}
    for target in ("flight_id", "airline_code", "flight_number", "departure_airport", "arrival_airport"):
        cols[target], _ = typed(res.columns[target])

    if res.delay_causes:
        cols["delay_minutes"] = total_delay([typed(c) for c in res.delay_causes])
    else:
        cols["delay_minutes"] = reported_delay(*typed(res.columns["delay_minutes"]))

    pax = res.columns["passengers_boarded"]
    cols["passengers_boarded"] = (
        impute_passengers(None, None, res.constants["passengers_boarded"])
        if pax is None else impute_passengers(*typed(pax))
    )
    rev = res.columns["ticket_revenue_usd"]
    cols["ticket_revenue_usd"] = (
        impute_revenue(None, None, res.constants["ticket_revenue_usd"])
        if rev is None else impute_revenue(*typed(rev))
    )
    col, dtype = typed(res.columns["distance_km"])
    cols["distance_km"] = safe_double(col, dtype)
    col, dtype = typed(res.columns["scheduled_departure"])
    cols["dep_timestamp"] = lenient_timestamp(col, dtype)

    base = flights.select(*[c.alias(n) for n, c in cols.items()], *keep)
    ts = F.col("dep_timestamp")
    parts = time_parts(ts)
    return base.select(
        "*",
        *[c.alias(n) for n, c in parts.items()],
        delay_category_lenient(F.col("delay_minutes")).alias("delay_category"),
    )


def fact_flights(
    flights: DataFrame,
    airports: DataFrame,
    overrides: dict[str, str] | None = None,
    airport_key: str | None = None,
    resolution: Resolution | None = None,
) -> DataFrame:
    """Lenient flight fact: canonical columns, imputed measures, parsed time,
    delay class and both airports' city and country.

    One row per flight per matching departure airport row per matching arrival
    airport row (left joins on exact code text).
    """
    res = resolution or resolve_adaptive_flights(flights.columns, overrides)
    key = resolve_adaptive_airport_key(airports.columns, airport_key)
    base = adaptive_flight_columns(flights, res)
    joined = join_both_airports(
        base, airports, key, ADAPTIVE_AIRPORT_FIELDS["dep"], ADAPTIVE_AIRPORT_FIELDS["arr"]
    )
    return joined.select(*FACT_COLUMNS)


def mean_revenue(flights: DataFrame, column: str = "ticket_revenue_usd") -> DataFrame:
    """One-row frame: mean of non-NULL revenue, 0 when there is none."""
    return flights.agg(F.coalesce(F.avg(column), F.lit(0.0)).alias("mean_revenue_usd"))


def strict_flight_columns(flights: DataFrame) -> DataFrame:
    """Strict per-row derivations before the lookups: id filter, zero fills,
    exact time parse, delay class and revenue tier."""
    found = resolve_staged_flights(flights.columns)
    types = {f.name: f.dataType for f in flights.schema.fields}
    kept = fill_zero_measures(
        drop_null_ids(flights, found["flight_id"]), found["delay_minutes"], found["passengers_boarded"]
    )
    sched = found["scheduled_departure"]
    ts = strict_timestamp(F.col(sched), types[sched]).alias("dep_timestamp")
    rev = F.col(found["ticket_revenue_usd"])
    mean = mean_revenue(kept, found["ticket_revenue_usd"]).scalar()
    with_ts = kept.select("*", ts)
    return with_ts.select(
        "*",
        *[c.alias(n) for n, c in time_parts(F.col("dep_timestamp")).items()],
        delay_category_strict(F.col(found["delay_minutes"])).alias("delay_category"),
        revenue_tier(rev, mean, REVENUE_TIER_FACTOR).alias("revenue_tier"),
    )


def fact_flights_staged(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Strict flight fact: keeps every source column and adds parsed time,
    delay class, revenue tier and airport attributes (dep_iata, dep_city,
    dep_country, dep_region, arr_iata, arr_city, arr_country)."""
    key = resolve_staged_airport_key(airports.columns)
    derived = strict_flight_columns(flights)
    return join_both_airports(
        derived, airports, key, STAGED_AIRPORT_FIELDS["dep"], STAGED_AIRPORT_FIELDS["arr"]
    )


# Reference SQL (DuckDB dialect) stating what the lenient fact holds, used by
# the tests as an independent check of ``fact_flights`` over the tables
# ``flights`` and ``airports``. Other reference queries build on it as a CTE.
_LENIENT_TIME_RE = r"(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?"


def lenient_timestamp_sql(expr: str) -> str:
    """DuckDB expression parsing ``expr`` by the lenient departure-time rule."""
    t = f"trim({expr})"

    def field(i: int, width: int) -> str:
        g = f"regexp_extract({t}, '{_LENIENT_TIME_RE}', {i})"
        return f"lpad(coalesce(nullif({g}, ''), '0'), {width}, '0')"

    text = " || ".join(
        [field(1, 4), "'-'", field(2, 2), "'-'", field(3, 2), "' '",
         field(4, 2), "':'", field(5, 2), "':'", field(6, 2)]
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '{_LENIENT_TIME_RE}') "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    )


def strict_timestamp_sql(expr: str) -> str:
    """DuckDB expression parsing ``expr`` only when exactly yyyy-MM-dd HH:mm:ss."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


FACT_FLIGHTS_SQL = f"""
WITH parsed AS (
    SELECT *,
        {lenient_timestamp_sql('scheduled_departure')} AS _ts,
        coalesce(TRY_CAST(round_even(delay_minutes, 0) AS INTEGER), 0) AS _delay
    FROM flights
)
SELECT
    f.flight_id, f.airline_code, f.flight_number, f.departure_airport, f.arrival_airport,
    f._delay AS delay_minutes,
    coalesce(TRY_CAST(f.passengers_boarded AS INTEGER), 150) AS passengers_boarded,
    coalesce(TRY_CAST(f.ticket_revenue_usd AS DOUBLE), 25000.0) AS ticket_revenue_usd,
    TRY_CAST(f.distance_km AS DOUBLE) AS distance_km,
    f._ts AS dep_timestamp,
    CAST(year(f._ts) AS INTEGER) AS flight_year,
    CAST(month(f._ts) AS INTEGER) AS flight_month,
    CAST(hour(f._ts) AS INTEGER) AS departure_hour,
    CASE WHEN f._delay <= 0 THEN 'On-Time' WHEN f._delay <= 30 THEN 'Minor Delay'
         WHEN f._delay <= 120 THEN 'Moderate Delay' ELSE 'Severe Delay' END AS delay_category,
    dep.city AS dep_city, dep.country AS dep_country, arr.city AS arr_city, arr.country AS arr_country
FROM parsed f
LEFT JOIN airports dep ON f.departure_airport = dep.iata_code
LEFT JOIN airports arr ON f.arrival_airport = arr.iata_code
"""

# Reference SQL (DuckDB dialect) stating what the strict fact holds.
FACT_FLIGHTS_STAGED_SQL = rf"""
WITH kept AS (
    SELECT * REPLACE (
        coalesce(CASE WHEN isnan(delay_minutes) THEN NULL ELSE delay_minutes END, 0.0) AS delay_minutes,
        coalesce(passengers_boarded, 0) AS passengers_boarded)
    FROM flights WHERE flight_id IS NOT NULL
), m AS (
    SELECT coalesce(avg(ticket_revenue_usd), 0.0) AS mean_rev FROM kept
), t AS (
    SELECT kept.*,
        {strict_timestamp_sql('scheduled_departure')} AS dep_timestamp
    FROM kept
)
SELECT t.*,
    CAST(year(dep_timestamp) AS INTEGER) AS flight_year,
    CAST(month(dep_timestamp) AS INTEGER) AS flight_month,
    CAST(hour(dep_timestamp) AS INTEGER) AS departure_hour,
    CASE WHEN delay_minutes = 0 THEN 'On-Time' WHEN delay_minutes <= 30 THEN 'Minor Delay'
         WHEN delay_minutes <= 120 THEN 'Moderate Delay' ELSE 'Severe Delay' END AS delay_category,
    CASE WHEN ticket_revenue_usd >= m.mean_rev * 1.5 THEN 'HIGH'
         WHEN ticket_revenue_usd >= m.mean_rev THEN 'MEDIUM' ELSE 'LOW' END AS revenue_tier,
    dep.iata_code AS dep_iata, dep.city AS dep_city, dep.country AS dep_country, dep.region AS dep_region,
    arr.iata_code AS arr_iata, arr.city AS arr_city, arr.country AS arr_country
FROM t CROSS JOIN m
LEFT JOIN airports dep ON t.departure_airport = dep.iata_code
LEFT JOIN airports arr ON t.arrival_airport = arr.iata_code
"""

# Reference SQL (DuckDB dialect) of the lenient fact over the delay-cause layout
# ``flight_causes``: id from the first column, time from the fourth (an integer,
# hence always NULL), delay as the sum of the five rounded cause values.
CAUSE_SUM_SQL = " + ".join(
    [f"coalesce(TRY_CAST(round_even({c}, 0) AS INTEGER), 0)" for c in
     ("DELAY_DUE_CARRIER", "DELAY_DUE_LATE_AIRCRAFT", "DELAY_DUE_NAS")]
    + ["coalesce(TRY_CAST(round(TRY_CAST(trim(DELAY_DUE_SECURITY) AS DOUBLE), 0) AS INTEGER), 0)",
       "coalesce(TRY_CAST(round_even(DELAY_DUE_WEATHER, 0) AS INTEGER), 0)"]
)

FACT_FLIGHTS_CAUSES_SQL = f"""
WITH f AS (SELECT *, CAST(({CAUSE_SUM_SQL}) AS INTEGER) AS _delay FROM flight_causes)
SELECT f.FL_DATE AS flight_id, f.AIRLINE AS airline_code, f.FLIGHT_NUMBER AS flight_number,
       f.ORIGIN AS departure_airport, f.DEST AS arrival_airport, f._delay AS delay_minutes,
       150 AS passengers_boarded, 25000.0::DOUBLE AS ticket_revenue_usd, TRY_CAST(f.DISTANCE AS DOUBLE) AS distance_km,
       CAST(NULL AS TIMESTAMP) AS dep_timestamp, CAST(NULL AS INTEGER) AS flight_year,
       CAST(NULL AS INTEGER) AS flight_month, CAST(NULL AS INTEGER) AS departure_hour,
       CASE WHEN f._delay <= 0 THEN 'On-Time' WHEN f._delay <= 30 THEN 'Minor Delay'
            WHEN f._delay <= 120 THEN 'Moderate Delay' ELSE 'Severe Delay' END AS delay_category,
       dep.city AS dep_city, dep.country AS dep_country, arr.city AS arr_city, arr.country AS arr_country
FROM f
LEFT JOIN airports dep ON f.ORIGIN = dep.iata_code
LEFT JOIN airports arr ON f.DEST = arr.iata_code
"""
