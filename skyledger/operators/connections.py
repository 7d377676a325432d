"""Connections between flights: changes at an airport, the next flight after a cancellation, delay that aircraft pass on.

Copies of a leg share its leg_id and count once. Codes and registrations match as exact text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import lenient_timestamp
from .fact import lenient_timestamp_sql
from .feed import FLIGHT_STATUS_LATEST_SQL, flight_status_latest

#: Minutes between two legs that passengers can change in, least and most.
SHORTEST_CHANGE, LONGEST_CHANGE = 45, 180
#: Minutes on the ground that an aircraft needs; more than that makes up for delay.
GROUND_MINUTES = 30
#: Minutes by which departures of the disturbed hub are late.
HUB_DELAY = 120

_MINUTE = 60_000_000  # in microseconds
_NEVER = 2**62  # later than any time


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _microseconds(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(time))


def _changes(arrivals: pd.DataFrame, departures: pd.DataFrame) -> pd.DataFrame:
    """Connections and shortest journey between origins and destinations with a change at one airport.

    For each time of arrival, the departures in reach are looked up once per destination, in
    sorted order. Each origin then sums up those of its own times, so no two legs are paired.
    """
    times, at = np.unique(arrivals["scheduled_on"].to_numpy(), return_inverse=True)
    departures = departures.sort_values("scheduled_off")
    off, departing, arriving = (departures[c].to_numpy() for c in ("scheduled_off", "departures", "arrives"))
    # Departures in reach and the earliest time they arrive, by time of arrival (rows) and destination (columns).
    destinations = departures.groupby("destination").indices
    reached = np.zeros((len(times), len(destinations)), dtype="int64")
    earliest = np.full_like(reached, _NEVER)
    for column, rows in enumerate(destinations.values()):
        start = np.searchsorted(off[rows], times + SHORTEST_CHANGE * _MINUTE)
        end = np.searchsorted(off[rows], times + LONGEST_CHANGE * _MINUTE, side="right")
        total = np.append(0, departing[rows].cumsum())
        reached[:, column] = total[end] - total[start]
        # reduceat takes the ranges' starts and ends in turn; every other result lies between two ranges.
        least = np.minimum.reduceat(np.append(arriving[rows], _NEVER), np.column_stack([start, end]).ravel())[::2]
        earliest[:, column] = np.where(end > start, least, _NEVER)

    origins = arrivals.groupby("origin").indices
    number, leaves = arrivals["arrivals"].to_numpy(), arrivals["leaves"].to_numpy()
    connections = np.zeros((len(origins), len(destinations)), dtype="int64")
    fastest = np.zeros_like(connections)
    for row, rows in enumerate(origins.values()):
        connections[row] = number[rows] @ reached[at[rows]]
        fastest[row] = (earliest[at[rows]] - leaves[rows, None]).min(axis=0)
    row, column = connections.nonzero()
    return pd.DataFrame({
        "via": arrivals["via"].iloc[0] if len(arrivals) else None,
        "origin": np.array(list(origins), dtype=object)[row],
        "destination": np.array(list(destinations), dtype=object)[column],
        "connections": connections[row, column],
        "fastest": fastest[row, column],
    })


def one_stop_markets(legs: DataFrame) -> DataFrame:
    """Pairs of airports that can be travelled with one change: how often, where, how fast, and direct legs beside it.

    Connections are counted for each airport of change and two days from sorted times. The
    work follows the number of legs times that of destinations, not the square of the legs.
    """
    legs = legs.dropDuplicates(["leg_id"]).where(
        "departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND scheduled_on > scheduled_off"
    )
    timed = legs.withColumns({"scheduled_off": _microseconds("scheduled_off"), "scheduled_on": _microseconds("scheduled_on")})
    first = timed.groupBy(F.col("departure_airport").alias("origin"), F.col("arrival_airport").alias("via"), "scheduled_on").agg(
        F.count("*").alias("arrivals"), F.max("scheduled_off").alias("leaves")
    )
    second = timed.groupBy(F.col("departure_airport").alias("via"), F.col("arrival_airport").alias("destination"), "scheduled_off").agg(
        F.count("*").alias("departures"), F.min("scheduled_on").alias("arrives")
    )
    # A departure belongs to the periods of all arrivals that it can be reached from, two at most.
    two_days = lambda time: F.floor(time / (48 * 60 * _MINUTE))
    reachable_from = [two_days(F.col("scheduled_off") - change * _MINUTE) for change in (LONGEST_CHANGE, SHORTEST_CHANGE)]
    first = first.withColumn("period", two_days(F.col("scheduled_on")))
    second = second.withColumn("period", F.explode(F.array_distinct(F.array(*reachable_from))))
    changes = first.groupBy("via", "period").cogroup(second.groupBy("via", "period")).applyInPandas(
        _changes, "via string, origin string, destination string, connections long, fastest long"
    )
    by_airport = changes.where("origin <> destination").groupBy("origin", "destination", "via").agg(
        F.sum("connections").alias("connections"), F.min("fastest").alias("fastest")
    )
    markets = by_airport.groupBy("origin", "destination").agg(
        F.sum("connections").alias("connections"), F.count("*").alias("via_airports"), (F.min("fastest") / _MINUTE).alias("fastest_min")
    )
    direct = legs.groupBy(F.col("departure_airport").alias("origin"), F.col("arrival_airport").alias("destination")).agg(F.count("*").alias("direct_legs"))
    return markets.join(direct, ["origin", "destination"], "left").fillna(0, ["direct_legs"])


def next_flight_after_cancellation(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """For every cancelled flight, the next departure on its route that operates, and the minutes until then.

    Each route's departures are read backwards in time in one pass, which carries the earliest
    later one along. Departures at the same time count once, so a busy route stays short.
    """
    departure = lenient_timestamp(F.col("scheduled_departure"), flights.schema["scheduled_departure"].dataType)
    known = flights.select("flight_id", "departure_airport", "arrival_airport", departure.alias("dep_timestamp")).dropna(
        subset=["departure_airport", "arrival_airport", "dep_timestamp"]
    )
    cancelled = flight_status_latest(updates).where("status = 'cancelled'").select("flight_id", F.lit(True).alias("cancelled"))
    known = known.join(cancelled, "flight_id", "left").withColumn("cancelled", F.col("cancelled").isNotNull())
    # Of flights that operate only the time matters.
    rows = known.withColumn("flight_id", F.when(F.col("cancelled"), F.col("flight_id"))).distinct()
    backwards = Window.partitionBy("departure_airport", "arrival_airport").orderBy(-F.timestamp_diff("SECOND", _epoch(), F.col("dep_timestamp")))
    later = backwards.rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("next_departure", F.min(F.when(~F.col("cancelled"), F.col("dep_timestamp"))).over(later)).where("cancelled")
    wait = F.timestamp_diff("SECOND", F.col("dep_timestamp"), F.col("next_departure")) / 60
    return found.select("flight_id", "departure_airport", "arrival_airport", "dep_timestamp", "next_departure", wait.alias("wait_min"))


def hub_delay_spread(legs: DataFrame, delay: int = HUB_DELAY) -> DataFrame:
    """Airports that feel it if all departures of the busiest airport on its busiest day leave ``delay`` minutes late.

    An aircraft passes its delay on to its next leg, less the time on the ground that it
    doesn't need. Along a chain of legs the delay of one is thus the largest of all earlier
    ones, each less the spare time since: a running maximum, with the spare time summed up.
    """
    placed = legs.dropDuplicates(["leg_id"]).where("registration IS NOT NULL AND scheduled_off IS NOT NULL AND scheduled_on IS NOT NULL")
    day = F.col("scheduled_off").cast("date")
    busiest = lambda rows, key: rows.groupBy(key.alias("key")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "key").limit(1).select("key").scalar()
    hub = busiest(placed.where("departure_airport IS NOT NULL"), F.col("departure_airport"))
    disturbed = (F.col("departure_airport") == hub) & (day == busiest(placed.where(F.col("departure_airport") == hub), day))

    order = Window.partitionBy("registration").orderBy("scheduled_off", "leg_id")
    before = F.lag(F.struct("arrival_airport", "scheduled_on")).over(order)
    rows = placed.select("*", before.alias("before"), F.when(disturbed, delay * 60).otherwise(0).alias("start"))
    linked = F.coalesce(F.col("before.arrival_airport") == F.col("departure_airport"), F.lit(False))
    spare = F.timestamp_diff("SECOND", F.col("before.scheduled_on"), F.col("scheduled_off")) - GROUND_MINUTES * 60
    rows = rows.withColumns({"new_chain": (~linked).cast("int"), "spare": F.when(linked & (spare > 0), spare).otherwise(0)})
    rows = rows.withColumns({"chain": F.sum("new_chain").over(order), "total_spare": F.sum("spare").over(order)})
    earlier = Window.partitionBy("registration", "chain").orderBy("scheduled_off", "leg_id").rowsBetween(Window.unboundedPreceding, -1)
    inherited = F.max(F.col("start") + F.col("total_spare")).over(earlier) - F.col("total_spare")
    late = rows.withColumn("inherited", inherited).where("inherited > 0")
    return late.groupBy("departure_airport").agg(
        F.count("*").alias("late_legs"), (F.sum("inherited") / 60).alias("delay_min"), F.max("scheduled_off").alias("last_off")
    )


# Reference SQL (DuckDB dialect).
ONE_STOP_MARKETS_SQL = f"""
WITH l AS (
    SELECT DISTINCT leg_id, departure_airport AS a, arrival_airport AS b, scheduled_off AS off, scheduled_on AS arr FROM aircraft_legs
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND scheduled_on > scheduled_off
)
SELECT x.a AS origin, y.b AS destination, count(*) AS connections, count(DISTINCT x.b) AS via_airports,
       min(epoch(y.arr - x.off)) / 60 AS fastest_min, (SELECT count(*) FROM l WHERE a = x.a AND b = y.b) AS direct_legs
FROM l x JOIN l y ON x.b = y.a AND x.a <> y.b
    AND y.off BETWEEN x.arr + INTERVAL {SHORTEST_CHANGE} MINUTE AND x.arr + INTERVAL {LONGEST_CHANGE} MINUTE
GROUP BY x.a, y.b
"""

NEXT_FLIGHT_AFTER_CANCELLATION_SQL = f"""
WITH s AS ({FLIGHT_STATUS_LATEST_SQL}),
f AS (
    SELECT flight_id, departure_airport, arrival_airport, {lenient_timestamp_sql("scheduled_departure")} AS dep_timestamp,
           coalesce(flight_id IN (SELECT flight_id FROM s WHERE status = 'cancelled'), false) AS cancelled
    FROM flights WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
), c AS (
    SELECT DISTINCT flight_id, departure_airport, arrival_airport, dep_timestamp,
           (SELECT min(o.dep_timestamp) FROM f o WHERE NOT o.cancelled AND o.departure_airport = f.departure_airport
                AND o.arrival_airport = f.arrival_airport AND o.dep_timestamp > f.dep_timestamp) AS next_departure
    FROM f WHERE cancelled AND dep_timestamp IS NOT NULL
)
SELECT *, epoch(next_departure - dep_timestamp) / 60 AS wait_min FROM c
"""

HUB_DELAY_SPREAD_SQL = f"""
WITH RECURSIVE l AS (
    SELECT *, row_number() OVER (PARTITION BY registration ORDER BY scheduled_off, leg_id) AS n
    FROM (SELECT DISTINCT * FROM aircraft_legs WHERE registration IS NOT NULL AND scheduled_off IS NOT NULL AND scheduled_on IS NOT NULL)
), hub AS (
    SELECT departure_airport AS h FROM l WHERE h IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), day AS (
    SELECT CAST(scheduled_off AS DATE) AS d FROM l, hub WHERE departure_airport = h GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), s AS (
    SELECT l.*, CASE WHEN departure_airport = h AND CAST(scheduled_off AS DATE) = d THEN {HUB_DELAY}.0 ELSE 0.0 END AS start FROM l, hub, day
), chain AS (
    SELECT registration, n, arrival_airport, scheduled_on, 0.0::DOUBLE AS inherited, start::DOUBLE AS delay FROM s WHERE n = 1
    UNION ALL
    SELECT registration, n, arrival_airport, scheduled_on, inherited, greatest(start, inherited) FROM (
        SELECT s.registration, s.n, s.arrival_airport, s.scheduled_on, s.start, CASE WHEN s.departure_airport = c.arrival_airport
            THEN greatest(0, c.delay - greatest(0, epoch(s.scheduled_off - c.scheduled_on) / 60 - {GROUND_MINUTES})) ELSE 0 END AS inherited
        FROM chain c JOIN s ON s.registration = c.registration AND s.n = c.n + 1
    )
)
SELECT l.departure_airport, count(*) AS late_legs, sum(c.inherited) AS delay_min, max(l.scheduled_off) AS last_off
FROM chain c JOIN l USING (registration, n) WHERE c.inherited > 0 GROUP BY 1
"""
