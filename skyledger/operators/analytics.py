"""Operational analytics over the flight fact, the fleet and the cause layout.

Scale rules followed throughout:

* every per-group window runs on an aggregate (a carrier-day, a route-day, an
  airport-hour), never on raw flight rows, so a carrier or hub holding a large
  share of flights never lands whole in one task;
* exact percentiles come from a histogram of (carrier, delay) counts and a
  running sum over it, not from sorting each carrier's rows;
* shares divide by a total computed on the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import safe_int, strict_date
from ..functions.classify import ON_TIME
from .fact import FACT_FLIGHTS_SQL
from .summaries import AIRLINE_SUMMARY_SQL, AIRLINE_SUMMARY_STAGED_SQL

# Trailing window of the rolling carrier delay, in days (the day itself included).
ROLLING_DAYS = 7
# Route-days with a z-score above this are anomalies.
ANOMALY_Z = 3.0
# Percentiles reported per carrier.
PERCENTILES = (50, 90, 99)


def monthly_carrier_performance(fact: DataFrame) -> DataFrame:
    """On-time rate, mean delay, passengers and revenue per carrier and month."""
    rows = fact.where(F.col("airline_code").isNotNull() & F.col("dep_timestamp").isNotNull())
    return rows.groupBy("airline_code", "flight_year", "flight_month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((F.col("delay_category") == ON_TIME).cast("double")).alias("on_time_rate"),
        F.avg("delay_minutes").alias("mean_delay_min"),
        F.sum("passengers_boarded").cast("bigint").alias("total_passengers"),
        F.sum("ticket_revenue_usd").alias("total_revenue_usd"),
    )


def hourly_departure_profile(fact: DataFrame) -> DataFrame:
    """Departures per airport and hour of day, with the share of the airport's day."""
    counts = (
        fact.where(F.col("departure_airport").isNotNull() & F.col("departure_hour").isNotNull())
        .groupBy("departure_airport", "departure_hour")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    per_airport = Window.partitionBy("departure_airport")
    return counts.select(
        "departure_airport", "departure_hour", "flights",
        (F.col("flights") / F.sum("flights").over(per_airport)).alias("share"),
    )


def airport_roles_by_day(fact: DataFrame) -> DataFrame:
    """One (airport, flight_date, is_departure, is_arrival) row per flight end."""
    rows = fact.where(F.col("dep_timestamp").isNotNull()).select(
        F.to_date("dep_timestamp").alias("flight_date"), "departure_airport", "arrival_airport"
    )
    return rows.select(
        "flight_date",
        F.inline(
            F.array(
                F.struct(F.col("departure_airport").alias("airport"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("arrival_airport").alias("airport"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        ),
    ).where(F.col("airport").isNotNull())


def airport_daily_movements(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per airport and day."""
    return (
        airport_roles_by_day(fact)
        .groupBy("airport", "flight_date")
        .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
        .select("airport", "flight_date", "departures", "arrivals",
                (F.col("departures") + F.col("arrivals")).alias("movements"))
    )


def rolling_7day_carrier_delay(fact: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing ``days``-day flight count and mean delay per carrier, per day flown.

    Flights are first summed per carrier-day; the range window then runs over
    at most one row per calendar day of each carrier.
    """
    daily = (
        fact.where(F.col("airline_code").isNotNull() & F.col("dep_timestamp").isNotNull())
        .groupBy("airline_code", F.to_date("dep_timestamp").alias("flight_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("delay_minutes").alias("delay_sum"))
        .withColumn("day_no", F.unix_date("flight_date"))
    )
    w = Window.partitionBy("airline_code").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select(
        "airline_code", "flight_date",
        F.sum("n").over(w).cast("bigint").alias("flights_7d"),
        (F.sum("delay_sum").over(w) / F.sum("n").over(w)).alias("mean_delay_7d"),
    )


def route_delay_rank(fact: DataFrame) -> DataFrame:
    """Outbound routes of each airport ranked (dense) by mean delay, highest first."""
    routes = (
        fact.where(F.col("departure_airport").isNotNull() & F.col("arrival_airport").isNotNull())
        .groupBy("departure_airport", "arrival_airport")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay_minutes").alias("mean_delay_min"))
    )
    w = Window.partitionBy("departure_airport").orderBy(F.desc("mean_delay_min"))
    return routes.select("*", F.dense_rank().over(w).cast("int").alias("delay_rank"))


def carrier_monthly_revenue_share(fact: DataFrame) -> DataFrame:
    """Each carrier's share of its month's revenue (the NULL carrier is a group)."""
    monthly = (
        fact.where(F.col("dep_timestamp").isNotNull())
        .groupBy("flight_year", "flight_month", "airline_code")
        .agg(F.sum("ticket_revenue_usd").alias("revenue_usd"))
    )
    w = Window.partitionBy("flight_year", "flight_month")
    return monthly.select("*", F.try_divide("revenue_usd", F.sum("revenue_usd").over(w)).alias("share"))


def delay_percentiles_by_carrier(fact: DataFrame, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """Exact nearest-rank percentiles of delay per carrier.

    The p-th percentile is the smallest delay v with at least p% of the
    carrier's rows at or below v. Rows are reduced to a histogram of
    (carrier, delay) counts; a running sum over the histogram locates each
    rank, so the work per carrier is bounded by its number of distinct delays.
    """
    hist = (
        fact.where(F.col("airline_code").isNotNull())
        .groupBy("airline_code", "delay_minutes")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w_cum = Window.partitionBy("airline_code").orderBy("delay_minutes").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("airline_code")
    cum = hist.select("airline_code", "delay_minutes",
                      F.sum("n").over(w_cum).alias("cum"), F.sum("n").over(w_all).alias("total"))
    aggs = [F.first("total").alias("flights")]
    for p in percentiles:
        # smallest v whose cumulative count reaches p percent of the rows
        reached = F.col("cum") * F.lit(100) >= F.col("total") * F.lit(p)
        aggs.append(F.min(F.when(reached, F.col("delay_minutes"))).cast("int").alias(f"p{p}_delay"))
    return cum.groupBy("airline_code").agg(*aggs).select(
        "airline_code", F.col("flights").cast("bigint").alias("flights"), *[f"p{p}_delay" for p in percentiles]
    )


def undirected_route_pairs(fact: DataFrame) -> DataFrame:
    """Traffic per unordered airport pair, both directions and combined."""
    d, a = F.col("departure_airport"), F.col("arrival_airport")
    rows = fact.where(d.isNotNull() & a.isNotNull() & (d != a))
    lo, hi = F.least(d, a), F.greatest(d, a)
    return rows.groupBy(lo.alias("airport_a"), hi.alias("airport_b")).agg(
        F.sum((d == lo).cast("long")).alias("a_to_b"),
        F.sum((d == hi).cast("long")).alias("b_to_a"),
        F.count(F.lit(1)).alias("flights"),
    )


def airport_connectivity(flights: DataFrame) -> DataFrame:
    """Distinct destinations (other than itself) and carriers per departure airport."""
    rows = flights.where(F.col("departure_airport").isNotNull())
    other_dest = F.when(F.col("arrival_airport") != F.col("departure_airport"), F.col("arrival_airport"))
    # One row per airport, destination and carrier first: distinct counts copy their input rows.
    served = rows.groupBy("departure_airport", other_dest.alias("other"), "airline_code").agg(F.count(F.lit(1)).alias("n"))
    return served.groupBy("departure_airport").agg(
        F.countDistinct("other").alias("destinations"),
        F.countDistinct("airline_code").alias("carriers"),
        F.sum("n").alias("flights"),
    )


def fleet_summary(aircraft: DataFrame) -> DataFrame:
    """Fleet size, active aircraft, active seats and mean age per carrier and category."""
    active = F.coalesce(F.col("is_active"), F.lit(False))
    return aircraft.groupBy("airline_code", "category").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.sum(active.cast("long")).alias("active"),
        F.coalesce(F.sum(F.when(active, F.col("seating_capacity"))), F.lit(0)).cast("bigint").alias("active_seats"),
        F.avg("age_years").alias("mean_age_years"),
    )


def carrier_fleet_vs_traffic(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights and passengers beside active aircraft and seats, per carrier code.

    Both sides are aggregated per code before a full outer join of two small
    aggregates.
    """
    traffic = (
        flights.where(F.col("airline_code").isNotNull())
        .groupBy("airline_code")
        .agg(F.count(F.lit(1)).alias("flights"),
             F.coalesce(F.sum("passengers_boarded"), F.lit(0)).cast("bigint").alias("passengers"))
    )
    active = F.coalesce(F.col("is_active"), F.lit(False))
    fleet = (
        aircraft.where(F.col("airline_code").isNotNull())
        .groupBy(F.col("airline_code").alias("_code"))
        .agg(F.sum(active.cast("long")).alias("active_aircraft"),
             F.coalesce(F.sum(F.when(active, F.col("seating_capacity"))), F.lit(0)).cast("bigint").alias("active_seats"))
    )
    j = traffic.join(fleet, traffic["airline_code"] == fleet["_code"], "full_outer")
    return j.select(
        F.coalesce("airline_code", "_code").alias("airline_code"),
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("passengers", F.lit(0)).cast("bigint").alias("passengers"),
        F.coalesce("active_aircraft", F.lit(0)).cast("bigint").alias("active_aircraft"),
        F.coalesce("active_seats", F.lit(0)).cast("bigint").alias("active_seats"),
    )


# Output column of each delay cause in cause_minutes_by_carrier.
CAUSE_OUTPUT = {
    "DELAY_DUE_CARRIER": "carrier_min",
    "DELAY_DUE_WEATHER": "weather_min",
    "DELAY_DUE_NAS": "nas_min",
    "DELAY_DUE_SECURITY": "security_min",
    "DELAY_DUE_LATE_AIRCRAFT": "late_aircraft_min",
}


def cause_minutes_by_carrier(causes: DataFrame) -> DataFrame:
    """Delay minutes per carrier split by cause, each value rounded to an integer first."""
    types = {f.name: f.dataType for f in causes.schema.fields}
    mins = {
        out: F.coalesce(safe_int(F.col(src), types[src]), F.lit(0)).cast("bigint")
        for src, out in CAUSE_OUTPUT.items()
    }
    aggs = [F.count(F.lit(1)).alias("flights")] + [F.sum(c).cast("bigint").alias(n) for n, c in mins.items()]
    out = causes.groupBy(F.col("AIRLINE").alias("airline")).agg(*aggs)
    total = sum((F.col(n) for n in CAUSE_OUTPUT.values()), F.lit(0).cast("bigint"))
    return out.select("*", total.cast("bigint").alias("total_min"))


def cancellation_rate_monthly(causes: DataFrame) -> DataFrame:
    """Cancelled share per carrier and month of valid service days."""
    day = strict_date(F.col("FL_DATE"))
    rows = causes.select(F.col("AIRLINE").alias("airline"), day.alias("d"), "CANCELLED").where(
        F.col("airline").isNotNull() & F.col("d").isNotNull()
    )
    return (
        rows.groupBy("airline", F.year("d").alias("year"), F.month("d").alias("month"))
        .agg(F.count(F.lit(1)).alias("flights"),
             F.sum((F.col("CANCELLED") == 1.0).cast("long")).alias("cancelled"))
        .select("*", (F.col("cancelled") / F.col("flights")).alias("cancel_rate"))
    )


def route_day_delay_anomalies(fact: DataFrame, z_threshold: float = ANOMALY_Z) -> DataFrame:
    """Route-days whose mean delay lies more than ``z_threshold`` population
    standard deviations above the route's mean daily delay."""
    daily = (
        fact.where(F.col("departure_airport").isNotNull() & F.col("arrival_airport").isNotNull()
                   & F.col("dep_timestamp").isNotNull())
        .groupBy("departure_airport", "arrival_airport", F.to_date("dep_timestamp").alias("flight_date"))
        .agg(F.avg("delay_minutes").alias("daily_mean"))
    )
    w = Window.partitionBy("departure_airport", "arrival_airport")
    scored = daily.select(
        "*", F.avg("daily_mean").over(w).alias("route_mean"), F.stddev_pop("daily_mean").over(w).alias("route_std")
    )
    z = (F.col("daily_mean") - F.col("route_mean")) / F.col("route_std")
    return scored.where(F.col("route_std") > 0).select(
        "departure_airport", "arrival_airport", "flight_date", "daily_mean", "route_mean", z.alias("z")
    ).where(F.col("z") > z_threshold)


def profile_reconciliation(lenient: DataFrame, strict: DataFrame) -> DataFrame:
    """Carrier totals of the two profiles side by side (NULL code matches NULL code)."""
    l_ = lenient.select(
        F.col("airline_code").alias("_l_code"), F.lit(True).alias("_l"),
        F.col("total_flights").alias("lenient_flights"), F.col("total_passengers").alias("lenient_passengers"),
        F.col("total_revenue_usd").alias("lenient_revenue_usd"), F.col("avg_delay_min").alias("lenient_avg_delay"),
    )
    s_ = strict.select(
        F.col("airline_code").alias("_s_code"),
        F.col("total_flights").alias("strict_flights"), F.col("total_passengers").alias("strict_passengers"),
        F.col("total_revenue_usd").alias("strict_revenue_usd"), F.col("avg_delay_min").alias("strict_avg_delay"),
    )
    j = l_.join(s_, l_["_l_code"].eqNullSafe(s_["_s_code"]), "full_outer")
    code = F.when(F.col("_l").isNotNull(), F.col("_l_code")).otherwise(F.col("_s_code"))
    return j.select(
        code.alias("airline_code"), "lenient_flights", "strict_flights", "lenient_passengers",
        "strict_passengers", "lenient_revenue_usd", "strict_revenue_usd", "lenient_avg_delay", "strict_avg_delay",
    )



def airport_hourly_delay_profile(fact: DataFrame) -> DataFrame:
    """Mean delay and on-time rate per departure airport and hour of day."""
    rows = fact.where(F.col("departure_airport").isNotNull() & F.col("departure_hour").isNotNull())
    return rows.groupBy("departure_airport", "departure_hour").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("delay_minutes").alias("mean_delay_min"),
        F.avg((F.col("delay_category") == ON_TIME).cast("double")).alias("on_time_rate"),
    )


def cause_share_monthly(causes: DataFrame) -> DataFrame:
    """Each delay cause's minutes and share of the month's cause minutes (valid service days)."""
    types = {f.name: f.dataType for f in causes.schema.fields}
    day = strict_date(F.col("FL_DATE"))
    mins = F.array(*[
        F.struct(F.lit(out.removesuffix("_min")).alias("cause"),
                 F.coalesce(safe_int(F.col(src), types[src]), F.lit(0)).cast("bigint").alias("m"))
        for src, out in CAUSE_OUTPUT.items()
    ])
    per = (
        causes.where(day.isNotNull())
        .select(F.year(day).alias("year"), F.month(day).alias("month"), F.inline(mins))
        .groupBy("year", "month", "cause")
        .agg(F.sum("m").cast("bigint").alias("minutes"))
    )
    w = Window.partitionBy("year", "month")
    return per.select("*", F.try_divide("minutes", F.sum("minutes").over(w)).alias("share"))


def carrier_hub_concentration(flights: DataFrame) -> DataFrame:
    """Per carrier: its busiest departure airport, and the share of its departures
    at that airport and at its three busiest airports.

    Flights are counted per (carrier, airport) first; the ranking window runs
    over those counts only.
    """
    counts = (
        flights.where(F.col("airline_code").isNotNull() & F.col("departure_airport").isNotNull())
        .groupBy("airline_code", "departure_airport")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("airline_code").orderBy(F.desc("n"), F.asc("departure_airport"))
    ranked = counts.select("*", F.row_number().over(w).alias("r"))
    return ranked.groupBy("airline_code").agg(
        F.sum("n").alias("flights"),
        F.max(F.when(F.col("r") == 1, F.col("departure_airport"))).alias("top_airport"),
        (F.sum(F.when(F.col("r") == 1, F.col("n"))) / F.sum("n")).alias("top_share"),
        (F.sum(F.when(F.col("r") <= 3, F.col("n"))) / F.sum("n")).alias("top3_share"),
    )


# A route "worsened" when its on-time rate fell by at least this much from the month before.
WORSENED_DROP = 0.10


def route_punctuality_trend(fact: DataFrame, drop: float = WORSENED_DROP) -> DataFrame:
    """On-time rate per route and month, its change from the previous calendar
    month, and a flag when it fell by at least ``drop``.

    The lag runs over route-month aggregates (at most a dozen rows per route
    and year), never over raw flights.
    """
    monthly = (
        fact.where(F.col("departure_airport").isNotNull() & F.col("arrival_airport").isNotNull()
                   & F.col("dep_timestamp").isNotNull())
        .groupBy("departure_airport", "arrival_airport", "flight_year", "flight_month")
        .agg(F.count(F.lit(1)).alias("flights"),
             F.avg((F.col("delay_category") == ON_TIME).cast("double")).alias("on_time_rate"))
        .withColumn("_t", F.col("flight_year") * 12 + F.col("flight_month"))
    )
    w = Window.partitionBy("departure_airport", "arrival_airport").orderBy("_t")
    prev_t, prev_rate = F.lag("_t").over(w), F.lag("on_time_rate").over(w)
    change = F.when(F.col("_t") - prev_t == 1, F.col("on_time_rate") - prev_rate)
    out = monthly.select("departure_airport", "arrival_airport", "flight_year", "flight_month", "flights",
                         "on_time_rate", change.alias("change"))
    return out.withColumn("worsened", F.coalesce(F.col("change") <= -F.lit(drop), F.lit(False)))


# Reference SQL (DuckDB dialect) for the analytics queries.
MONTHLY_CARRIER_PERFORMANCE_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT airline_code, flight_year, flight_month, count(*) AS flights,
       avg(CASE WHEN delay_category = 'On-Time' THEN 1.0 ELSE 0.0 END) AS on_time_rate,
       avg(delay_minutes) AS mean_delay_min, CAST(sum(passengers_boarded) AS BIGINT) AS total_passengers,
       sum(ticket_revenue_usd) AS total_revenue_usd
FROM fact WHERE airline_code IS NOT NULL AND dep_timestamp IS NOT NULL
GROUP BY airline_code, flight_year, flight_month
"""

HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL}),
c AS (SELECT departure_airport, departure_hour, count(*) AS flights FROM fact
      WHERE departure_airport IS NOT NULL AND departure_hour IS NOT NULL GROUP BY ALL)
SELECT departure_airport, departure_hour, flights,
       flights / sum(flights) OVER (PARTITION BY departure_airport) AS share
FROM c
"""

AIRPORT_DAILY_MOVEMENTS_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL}),
ends AS (
    SELECT departure_airport AS airport, CAST(dep_timestamp AS DATE) AS flight_date, 1 AS d, 0 AS a
    FROM fact WHERE dep_timestamp IS NOT NULL AND departure_airport IS NOT NULL
    UNION ALL
    SELECT arrival_airport, CAST(dep_timestamp AS DATE), 0, 1
    FROM fact WHERE dep_timestamp IS NOT NULL AND arrival_airport IS NOT NULL
)
SELECT airport, flight_date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(d) + sum(a) AS BIGINT) AS movements
FROM ends GROUP BY airport, flight_date
"""

ROLLING_7DAY_CARRIER_DELAY_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL}),
days AS (SELECT DISTINCT airline_code, CAST(dep_timestamp AS DATE) AS flight_date FROM fact
         WHERE airline_code IS NOT NULL AND dep_timestamp IS NOT NULL)
SELECT d.airline_code, d.flight_date, count(*) AS flights_7d, avg(f.delay_minutes) AS mean_delay_7d
FROM days d JOIN fact f ON f.airline_code = d.airline_code AND f.dep_timestamp IS NOT NULL
 AND CAST(f.dep_timestamp AS DATE) BETWEEN d.flight_date - INTERVAL 6 DAY AND d.flight_date
GROUP BY d.airline_code, d.flight_date
"""

ROUTE_DELAY_RANK_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL}),
r AS (SELECT departure_airport, arrival_airport, count(*) AS flights, avg(delay_minutes) AS mean_delay_min
      FROM fact WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY departure_airport ORDER BY mean_delay_min DESC) AS INTEGER) AS delay_rank
FROM r
"""

CARRIER_MONTHLY_REVENUE_SHARE_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL}),
m AS (SELECT flight_year, flight_month, airline_code, sum(ticket_revenue_usd) AS revenue_usd
      FROM fact WHERE dep_timestamp IS NOT NULL GROUP BY ALL)
SELECT *, revenue_usd / sum(revenue_usd) OVER (PARTITION BY flight_year, flight_month) AS share FROM m
"""

DELAY_PERCENTILES_BY_CARRIER_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL}),
r AS (SELECT airline_code, delay_minutes,
             row_number() OVER (PARTITION BY airline_code ORDER BY delay_minutes) AS rn,
             count(*) OVER (PARTITION BY airline_code) AS n
      FROM fact WHERE airline_code IS NOT NULL)
SELECT airline_code, max(n) AS flights,
       CAST(min(delay_minutes) FILTER (WHERE rn * 100 >= n * 50) AS INTEGER) AS p50_delay,
       CAST(min(delay_minutes) FILTER (WHERE rn * 100 >= n * 90) AS INTEGER) AS p90_delay,
       CAST(min(delay_minutes) FILTER (WHERE rn * 100 >= n * 99) AS INTEGER) AS p99_delay
FROM r GROUP BY airline_code
"""

UNDIRECTED_ROUTE_PAIRS_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT least(departure_airport, arrival_airport) AS airport_a, greatest(departure_airport, arrival_airport) AS airport_b,
       count(*) FILTER (WHERE departure_airport < arrival_airport) AS a_to_b,
       count(*) FILTER (WHERE departure_airport > arrival_airport) AS b_to_a,
       count(*) AS flights
FROM fact WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND departure_airport <> arrival_airport
GROUP BY 1, 2
"""

AIRPORT_CONNECTIVITY_SQL = """
SELECT departure_airport,
       count(DISTINCT arrival_airport) FILTER (WHERE arrival_airport <> departure_airport) AS destinations,
       count(DISTINCT airline_code) AS carriers, count(*) AS flights
FROM flights WHERE departure_airport IS NOT NULL GROUP BY departure_airport
"""

FLEET_SUMMARY_SQL = """
SELECT airline_code, category, count(*) AS aircraft,
       count(*) FILTER (WHERE is_active) AS active,
       CAST(coalesce(sum(seating_capacity) FILTER (WHERE is_active), 0) AS BIGINT) AS active_seats,
       avg(age_years) AS mean_age_years
FROM aircraft GROUP BY airline_code, category
"""

CARRIER_FLEET_VS_TRAFFIC_SQL = """
WITH t AS (SELECT airline_code, count(*) AS flights, CAST(coalesce(sum(passengers_boarded), 0) AS BIGINT) AS passengers
           FROM flights WHERE airline_code IS NOT NULL GROUP BY airline_code),
a AS (SELECT airline_code, count(*) FILTER (WHERE is_active) AS active_aircraft,
             CAST(coalesce(sum(seating_capacity) FILTER (WHERE is_active), 0) AS BIGINT) AS active_seats
      FROM aircraft WHERE airline_code IS NOT NULL GROUP BY airline_code)
SELECT coalesce(t.airline_code, a.airline_code) AS airline_code, coalesce(t.flights, 0) AS flights,
       coalesce(t.passengers, 0) AS passengers, coalesce(a.active_aircraft, 0) AS active_aircraft,
       coalesce(a.active_seats, 0) AS active_seats
FROM t FULL OUTER JOIN a ON t.airline_code = a.airline_code
"""

_CAUSE_INT = {
    "DELAY_DUE_CARRIER": "coalesce(TRY_CAST(round_even(DELAY_DUE_CARRIER, 0) AS INTEGER), 0)",
    "DELAY_DUE_WEATHER": "coalesce(TRY_CAST(round_even(DELAY_DUE_WEATHER, 0) AS INTEGER), 0)",
    "DELAY_DUE_NAS": "coalesce(TRY_CAST(round_even(DELAY_DUE_NAS, 0) AS INTEGER), 0)",
    "DELAY_DUE_SECURITY": "coalesce(TRY_CAST(round(TRY_CAST(trim(DELAY_DUE_SECURITY) AS DOUBLE), 0) AS INTEGER), 0)",
    "DELAY_DUE_LATE_AIRCRAFT": "coalesce(TRY_CAST(round_even(DELAY_DUE_LATE_AIRCRAFT, 0) AS INTEGER), 0)",
}

CAUSE_MINUTES_BY_CARRIER_SQL = f"""
SELECT AIRLINE AS airline, count(*) AS flights,
       CAST(sum({_CAUSE_INT['DELAY_DUE_CARRIER']}) AS BIGINT) AS carrier_min,
       CAST(sum({_CAUSE_INT['DELAY_DUE_WEATHER']}) AS BIGINT) AS weather_min,
       CAST(sum({_CAUSE_INT['DELAY_DUE_NAS']}) AS BIGINT) AS nas_min,
       CAST(sum({_CAUSE_INT['DELAY_DUE_SECURITY']}) AS BIGINT) AS security_min,
       CAST(sum({_CAUSE_INT['DELAY_DUE_LATE_AIRCRAFT']}) AS BIGINT) AS late_aircraft_min,
       CAST(sum({' + '.join(_CAUSE_INT.values())}) AS BIGINT) AS total_min
FROM flight_causes GROUP BY AIRLINE
"""

CANCELLATION_RATE_MONTHLY_SQL = """
WITH r AS (SELECT AIRLINE AS airline, try_strptime(FL_DATE, '%Y-%m-%d') AS d, CANCELLED FROM flight_causes
           WHERE AIRLINE IS NOT NULL AND regexp_full_match(FL_DATE, '\\d{4}-\\d{2}-\\d{2}'))
SELECT airline, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1.0) AS cancelled,
       count(*) FILTER (WHERE CANCELLED = 1.0) / count(*) AS cancel_rate
FROM r WHERE d IS NOT NULL GROUP BY ALL
"""

ROUTE_DAY_DELAY_ANOMALIES_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL}),
daily AS (SELECT departure_airport, arrival_airport, CAST(dep_timestamp AS DATE) AS flight_date,
                 avg(delay_minutes) AS daily_mean
          FROM fact WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND dep_timestamp IS NOT NULL
          GROUP BY ALL),
s AS (SELECT *, avg(daily_mean) OVER w AS route_mean, stddev_pop(daily_mean) OVER w AS route_std
      FROM daily WINDOW w AS (PARTITION BY departure_airport, arrival_airport))
SELECT departure_airport, arrival_airport, flight_date, daily_mean, route_mean,
       (daily_mean - route_mean) / route_std AS z
FROM s WHERE route_std > 0 AND (daily_mean - route_mean) / route_std > 3
"""

PROFILE_RECONCILIATION_SQL = f"""
WITH l AS ({AIRLINE_SUMMARY_SQL}), s AS ({AIRLINE_SUMMARY_STAGED_SQL})
SELECT CASE WHEN l.total_flights IS NOT NULL THEN l.airline_code ELSE s.airline_code END AS airline_code,
       l.total_flights AS lenient_flights, s.total_flights AS strict_flights,
       l.total_passengers AS lenient_passengers, s.total_passengers AS strict_passengers,
       l.total_revenue_usd AS lenient_revenue_usd, s.total_revenue_usd AS strict_revenue_usd,
       l.avg_delay_min AS lenient_avg_delay, s.avg_delay_min AS strict_avg_delay
FROM l FULL OUTER JOIN s ON l.airline_code IS NOT DISTINCT FROM s.airline_code
"""

AIRPORT_HOURLY_DELAY_PROFILE_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL})
SELECT departure_airport, departure_hour, count(*) AS flights, avg(delay_minutes) AS mean_delay_min,
       avg(CASE WHEN delay_category = 'On-Time' THEN 1.0 ELSE 0.0 END) AS on_time_rate
FROM fact WHERE departure_airport IS NOT NULL AND departure_hour IS NOT NULL GROUP BY ALL
"""

CAUSE_SHARE_MONTHLY_SQL = f"""
WITH r AS (SELECT try_strptime(FL_DATE, '%Y-%m-%d') AS d, * FROM flight_causes
           WHERE regexp_full_match(FL_DATE, '\\d{{4}}-\\d{{2}}-\\d{{2}}')),
m AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, c.cause, c.minutes
    FROM r, LATERAL (VALUES
        ('carrier', {_CAUSE_INT['DELAY_DUE_CARRIER']}), ('weather', {_CAUSE_INT['DELAY_DUE_WEATHER']}),
        ('nas', {_CAUSE_INT['DELAY_DUE_NAS']}), ('security', {_CAUSE_INT['DELAY_DUE_SECURITY']}),
        ('late_aircraft', {_CAUSE_INT['DELAY_DUE_LATE_AIRCRAFT']})) AS c(cause, minutes)
    WHERE d IS NOT NULL
),
g AS (SELECT year, month, cause, CAST(sum(minutes) AS BIGINT) AS minutes FROM m GROUP BY ALL)
SELECT *, minutes / sum(minutes) OVER (PARTITION BY year, month) AS share FROM g
"""

CARRIER_HUB_CONCENTRATION_SQL = """
WITH c AS (SELECT airline_code, departure_airport, count(*) AS n FROM flights
           WHERE airline_code IS NOT NULL AND departure_airport IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY airline_code ORDER BY n DESC, departure_airport) AS r FROM c)
SELECT airline_code, CAST(sum(n) AS BIGINT) AS flights, max(departure_airport) FILTER (WHERE r = 1) AS top_airport,
       sum(n) FILTER (WHERE r = 1) / sum(n) AS top_share, sum(n) FILTER (WHERE r <= 3) / sum(n) AS top3_share
FROM r GROUP BY airline_code
"""

ROUTE_PUNCTUALITY_TREND_SQL = f"""
WITH fact AS ({FACT_FLIGHTS_SQL}),
m AS (SELECT departure_airport, arrival_airport, flight_year, flight_month, count(*) AS flights,
             avg(CASE WHEN delay_category = 'On-Time' THEN 1.0 ELSE 0.0 END) AS on_time_rate,
             flight_year * 12 + flight_month AS t
      FROM fact WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND dep_timestamp IS NOT NULL
      GROUP BY departure_airport, arrival_airport, flight_year, flight_month),
c AS (SELECT m.*, CASE WHEN t - lag(t) OVER w = 1 THEN on_time_rate - lag(on_time_rate) OVER w END AS change
      FROM m WINDOW w AS (PARTITION BY departure_airport, arrival_airport ORDER BY t))
SELECT departure_airport, arrival_airport, flight_year, flight_month, flights, on_time_rate, change,
       coalesce(change <= -0.1, false) AS worsened
FROM c
"""
