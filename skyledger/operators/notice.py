"""How long before departure the status feed announced a delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import lenient_timestamp
from .fact import lenient_timestamp_sql
from .feed import normalized_status

#: A flight is late when it leaves more than this many minutes after its time.
LATE_MINUTES = 15


def _late(delay: str) -> Column:
    return (F.col(delay) > LATE_MINUTES) & ~F.isnan(delay)


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` for each ``key``, as columns key and median; NULL values are left out.

    Values are first counted by their whole part. Only those whose whole part holds a
    middle place are put in order, so no task sorts or holds all values of a large key.
    """
    rows = rows.where(F.col(value).isNotNull()).select(key, value, F.floor(value).alias("_whole"))
    by_key = Window.partitionBy(key)
    counts = rows.groupBy(key, "_whole").agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_upto", F.sum("_n").over(by_key.orderBy("_whole"))).withColumn("_all", F.sum("_n").over(by_key))
    middles = F.array_distinct(F.array(F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")))
    wanted = counts.withColumn("_places", F.filter(middles, lambda m: (m > F.col("_upto") - F.col("_n")) & (m <= F.col("_upto"))))
    wanted = wanted.where(F.size("_places") > 0).select(
        F.col(key).alias("_key"), F.col("_whole").alias("_part"), "_places", (F.col("_upto") - F.col("_n")).alias("_before")
    )
    near = rows.join(wanted, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_whole") == F.col("_part")))
    place = F.row_number().over(Window.partitionBy(key, "_whole").orderBy(value)) + F.col("_before")
    middle = near.withColumn("_place", place).where(F.array_contains("_places", F.col("_place")))
    return middle.groupBy(key).agg(F.avg(value).alias("median"))


def delay_notice_by_carrier(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Per carrier, late flights, how many the feed announced before departure, and the median notice.

    A message announces a delay when it says more than 15 minutes, delayed or cancelled.
    Messages are reduced to the earliest of each flight before they meet the flights.
    """
    departure = lenient_timestamp(F.col("scheduled_departure"), flights.schema["scheduled_departure"].dataType)
    late = flights.select("flight_id", "airline_code", departure.alias("departure"), "delay_minutes").where(
        F.expr("flight_id IS NOT NULL AND airline_code IS NOT NULL AND departure IS NOT NULL") & _late("delay_minutes")
    )
    announced = _late("delay_minutes") | normalized_status(F.col("status")).isin("delayed", "cancelled")
    first = updates.where(announced).groupBy("flight_id").agg(F.min("received_at").alias("told"))
    micros = F.timestamp_diff("MICROSECOND", F.col("told"), F.col("departure"))
    known = late.join(first, "flight_id", "left").select(
        "airline_code", F.when(F.col("told") < F.col("departure"), micros / 60e6).alias("notice")
    )
    totals = known.groupBy("airline_code").agg(F.count("*").alias("late_flights"), F.count("notice").alias("warned"))
    return totals.join(exact_median(known, "airline_code", "notice"), "airline_code", "left").select(
        "airline_code", "late_flights", "warned",
        (F.col("warned") / F.col("late_flights")).alias("warned_share"), F.col("median").alias("median_notice_min"),
    )


# Reference SQL (DuckDB dialect).
DELAY_NOTICE_BY_CARRIER_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS n, {lenient_timestamp_sql('scheduled_departure')} AS departure FROM flights),
f AS (SELECT n, flight_id, airline_code, departure FROM p
      WHERE flight_id IS NOT NULL AND airline_code IS NOT NULL AND departure IS NOT NULL
        AND delay_minutes > {LATE_MINUTES} AND NOT isnan(delay_minutes)),
w AS (SELECT f.n, f.airline_code, epoch(any_value(f.departure) - min(u.received_at)) / 60 AS notice
      FROM f LEFT JOIN flight_updates u ON u.flight_id = f.flight_id AND u.received_at < f.departure
       AND ((u.delay_minutes > {LATE_MINUTES} AND NOT isnan(u.delay_minutes)) OR lower(trim(u.status)) IN ('delayed', 'cancelled'))
      GROUP BY ALL)
SELECT airline_code, count(*) AS late_flights, count(notice) AS warned, count(notice) / count(*) AS warned_share,
       median(notice) AS median_notice_min
FROM w GROUP BY ALL
"""
