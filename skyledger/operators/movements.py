"""Turnarounds, inherited delay, stand use and aircraft types, from the movement log.

Copies of a leg share its leg_id and count once. Legs of an airframe are put in order
by scheduled_off, then leg_id. Codes and registrations match as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turnarounds shorter than this many minutes are tight.
TIGHT_MINUTES = 30


def _minutes(start: str, end: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 60


def _airframe_legs(legs: DataFrame) -> tuple[DataFrame, Window]:
    """Legs that have a place in their airframe's order, and that order."""
    placed = legs.dropDuplicates(["leg_id"]).where("registration IS NOT NULL AND scheduled_off IS NOT NULL")
    return placed, Window.partitionBy("registration").orderBy("scheduled_off", "leg_id")


def route_turnaround_gaps(legs: DataFrame, tight_minutes: float = TIGHT_MINUTES) -> DataFrame:
    """Per airport and carrier, the time from an arrival to the next departure of its flight number.

    Arrivals and departures of a flight number at an airport are read backwards in time in
    one pass, which carries the earliest later departure along. Two arrivals may meet the
    same departure; an arrival never meets the departure of its own leg.
    """
    legs = legs.dropDuplicates(["leg_id"]).where("airline_code IS NOT NULL AND flight_number IS NOT NULL")
    key = ["airline_code", "flight_number", "airport"]
    moves = legs.select(
        "leg_id", "airline_code", "flight_number",
        F.inline(F.array(
            F.struct(F.col("arrival_airport").alias("airport"), F.col("on_block").alias("at"), F.lit(True).alias("arrives")),
            F.struct(F.col("departure_airport").alias("airport"), F.col("off_block").alias("at"), F.lit(False).alias("arrives")),
        )),
    ).where("airport IS NOT NULL AND at IS NOT NULL")
    # At the same moment departures are read first, so an arrival can meet them.
    backwards = Window.partitionBy(*key).orderBy(F.desc("at"), "arrives", "leg_id")
    later = F.last(F.when(~F.col("arrives"), F.col("at")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    departure = F.when(~F.col("arrives"), F.struct("leg_id", "at", "later"))
    met = F.last(departure, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    arrivals = moves.withColumn("later", later).withColumn("met", met).where("arrives")
    gaps = arrivals.withColumn("next", F.when(F.col("met.leg_id") == F.col("leg_id"), F.col("met.later")).otherwise(F.col("met.at")))
    gaps = gaps.where("next IS NOT NULL").withColumn("gap", _minutes("at", "next"))
    return gaps.groupBy("airport", "airline_code").agg(
        F.count("*").alias("turnarounds"),
        F.count_if(F.col("gap") < tight_minutes).alias("tight_turnarounds"),
        F.min("gap").alias("shortest_min"),
        F.median("gap").alias("median_min"),
    )


def knock_on_delay(legs: DataFrame) -> DataFrame:
    """Per departure airport, minutes of late departure and how many of them the airframe brought along.

    A leg inherits the smaller of its own departure delay and the arrival delay of the
    airframe's previous leg, if that leg ended where this one starts.
    """
    placed, order = _airframe_legs(legs)
    delays = placed.select(
        "registration", "leg_id", "scheduled_off", "departure_airport", "arrival_airport",
        _minutes("scheduled_off", "off_block").alias("late"), _minutes("scheduled_on", "on_block").alias("late_in"),
    )
    before = F.lag(F.struct("arrival_airport", "late_in")).over(order)
    late = delays.withColumn("before", before).where("departure_airport IS NOT NULL AND late > 0")
    brought = (F.col("before.arrival_airport") == F.col("departure_airport")) & (F.col("before.late_in") > 0)
    inherited = F.when(brought, F.least("late", "before.late_in")).otherwise(0.0)
    totals = late.groupBy("departure_airport").agg(
        F.count("*").alias("late_departures"), F.sum("late").alias("late_min"), F.sum(inherited).alias("inherited_min")
    )
    return totals.withColumn("inherited_share", F.col("inherited_min") / F.col("late_min"))


def stand_occupancy_peak(legs: DataFrame) -> DataFrame:
    """Per airport, the stays of aircraft, the most at one moment, and the first moment with that many.

    Arrivals and departures are netted per airport and minute before they are added up,
    so the running sum of a busy airport covers its minutes, not its flights.
    """
    placed, order = _airframe_legs(legs)
    following = F.lead(F.struct("departure_airport", "off_block")).over(order)
    stays = placed.withColumn("following", following).where(
        "following.departure_airport = arrival_airport AND following.off_block > on_block"
    )
    changes = stays.select(
        F.col("arrival_airport").alias("airport"),
        F.inline(F.array(
            F.struct(F.col("on_block").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("following.off_block").alias("at"), F.lit(-1).alias("change")),
        )),
    )
    moments = changes.groupBy("airport", "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("began"))
    present = F.sum("change").over(Window.partitionBy("airport").orderBy("at"))
    peaks = moments.withColumn("present", present).groupBy("airport").agg(
        F.sum("began").alias("stays"), F.min(F.struct((-F.col("present")).alias("fewest"), "at")).alias("peak")
    )
    return peaks.select("airport", "stays", (-F.col("peak.fewest")).alias("peak_aircraft"), F.col("peak.at").alias("peak_from"))


def aircraft_type_performance(aircraft: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs, punctuality and seat load of each aircraft type.

    Legs are summed per airframe before the register is looked up. An airframe that the
    register lacks or lists more than once has no known type, and NULL is a type of its own.
    """
    late = _minutes("scheduled_off", "off_block")
    flown = legs.dropDuplicates(["leg_id"]).groupBy("registration").agg(
        F.count("*").alias("legs"),
        F.count(late).alias("timed"),
        F.sum(late).alias("late"),
        F.count_if(late <= 0).alias("on_time"),
        F.count("passengers_boarded").alias("counted"),
        F.sum("passengers_boarded").alias("passengers"),
    )
    register = aircraft.groupBy("registration").agg(
        F.count("*").alias("listed"), F.first("icao_type").alias("icao_type"), F.first("seating_capacity").alias("seats")
    ).where("listed = 1")
    seated = F.col("seats").isNotNull()
    return flown.join(register, "registration", "left").groupBy("icao_type").agg(
        F.sum("legs").alias("legs"),
        F.try_divide(F.sum("late"), F.sum("timed")).alias("mean_delay_min"),
        F.try_divide(F.sum("on_time"), F.sum("timed")).alias("on_time_rate"),
        F.try_divide(F.sum(F.when(seated, F.col("passengers"))), F.sum(F.col("counted") * F.col("seats"))).alias("load_factor"),
    )


# Reference SQL (DuckDB dialect).
_LEGS_SQL = "l AS (SELECT DISTINCT * FROM aircraft_legs)"

ROUTE_TURNAROUND_GAPS_SQL = f"""
WITH {_LEGS_SQL},
g AS (SELECT a.leg_id, a.arrival_airport AS airport, a.airline_code,
             epoch(min(d.off_block) - any_value(a.on_block)) / 60 AS gap
      FROM l a JOIN l d ON a.airline_code = d.airline_code AND a.flight_number = d.flight_number
       AND a.arrival_airport = d.departure_airport AND d.off_block >= a.on_block AND a.leg_id <> d.leg_id
      GROUP BY ALL)
SELECT airport, airline_code, count(*) AS turnarounds, count(*) FILTER (WHERE gap < {TIGHT_MINUTES}) AS tight_turnarounds,
       min(gap) AS shortest_min, median(gap) AS median_min
FROM g GROUP BY ALL
"""

_ORDERED_SQL = f"""{_LEGS_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY registration ORDER BY scheduled_off, leg_id) AS place,
             epoch(off_block - scheduled_off) / 60 AS late, epoch(on_block - scheduled_on) / 60 AS late_in
      FROM l WHERE registration IS NOT NULL AND scheduled_off IS NOT NULL)"""

KNOCK_ON_DELAY_SQL = f"""
WITH {_ORDERED_SQL},
k AS (SELECT b.departure_airport, b.late,
             CASE WHEN a.arrival_airport = b.departure_airport AND a.late_in > 0 THEN least(a.late_in, b.late) ELSE 0 END AS inherited
      FROM o b LEFT JOIN o a ON a.registration = b.registration AND a.place = b.place - 1
      WHERE b.late > 0 AND b.departure_airport IS NOT NULL)
SELECT departure_airport, count(*) AS late_departures, sum(late) AS late_min, sum(inherited) AS inherited_min,
       sum(inherited) / sum(late) AS inherited_share
FROM k GROUP BY ALL
"""

STAND_OCCUPANCY_PEAK_SQL = f"""
WITH {_ORDERED_SQL},
s AS (SELECT a.arrival_airport AS airport, a.on_block AS b, d.off_block AS e
      FROM o a JOIN o d ON a.registration = d.registration AND d.place = a.place + 1
       AND a.arrival_airport = d.departure_airport AND a.on_block < d.off_block),
n AS (SELECT t.airport, t.b AS peak_from, count(*) AS present
      FROM (SELECT DISTINCT airport, b FROM s) t JOIN s ON s.airport = t.airport AND s.b <= t.b AND s.e > t.b GROUP BY ALL),
c AS (SELECT airport, count(*) AS stays FROM s GROUP BY ALL)
SELECT airport, stays, present AS peak_aircraft, peak_from FROM n JOIN c USING (airport)
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY present DESC, peak_from) = 1
"""

AIRCRAFT_TYPE_PERFORMANCE_SQL = f"""
WITH {_LEGS_SQL},
r AS (SELECT * FROM aircraft QUALIFY count(*) OVER (PARTITION BY registration) = 1),
j AS (SELECT icao_type, seating_capacity AS seats, passengers_boarded AS p, epoch(off_block - scheduled_off) / 60 AS late
      FROM l LEFT JOIN r ON l.registration = r.registration)
SELECT icao_type, count(*) AS legs, avg(late) AS mean_delay_min, avg(CASE WHEN late <= 0 THEN 1.0 WHEN late > 0 THEN 0 END) AS on_time_rate,
       sum(p) FILTER (WHERE seats IS NOT NULL) / nullif(sum(seats) FILTER (WHERE p IS NOT NULL), 0) AS load_factor
FROM j GROUP BY ALL
"""
