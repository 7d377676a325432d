"""The flight status message feed: de-duplication and latest status per flight.

Copies of one message share its ``update_id`` and are identical, so every
operator here is an aggregation that is insensitive to copies (max, distinct
count) and needs no separate de-duplication shuffle.

The latest message of a flight has the greatest event time (a NULL event time
ranks below any time), ties broken by the greater receive time, then the
greater update id. The ordering is expressed as a struct and reduced with
``max``, which is associative, commutative and idempotent: the same operator
merges batches in any order and tolerates re-delivered messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import utc_instant
from .fact import FACT_FLIGHTS_SQL

UPDATE_COLUMNS = ("update_id", "flight_id", "status", "delay_minutes", "source", "event_time", "received_at")

# A message counts as late when received more than this many hours after its event.
LATE_AFTER_HOURS = 1


def normalized_status(c: Column) -> Column:
    """Status text with surrounding spaces removed, lower-cased (NULL stays NULL)."""
    return F.lower(F.trim(c))


def message_order(*payload: Column) -> Column:
    """Struct ordering messages by recency, with ``payload`` fields carried along."""
    return F.struct(
        F.col("event_time").isNotNull().alias("_has_time"),
        F.col("event_time").alias("_event_time"),
        F.col("received_at").alias("_received_at"),
        F.col("update_id").alias("_update_id"),
        *payload,
    )


def latest_status_parts(updates: DataFrame) -> DataFrame:
    """Per flight: the latest message, the latest message with a delay, and the
    distinct message ids seen (as a count).

    Spark aggregates by (flight, message) first and then by flight, each with
    a map-side partial step, so neither a flight with very many messages nor
    a message delivered very many times lands whole in one task.
    """
    latest = message_order(F.col("status").alias("status"))
    with_delay = F.when(
        F.col("delay_minutes").isNotNull(), message_order(F.col("delay_minutes").alias("delay_minutes"))
    )
    return updates.groupBy("flight_id").agg(
        F.max(latest).alias("latest"),
        F.max(with_delay).alias("latest_delay"),
        F.countDistinct("update_id").alias("messages"),
    )


def flight_status_latest(updates: DataFrame) -> DataFrame:
    """Current status of each flight, ignoring re-delivered copies."""
    parts = latest_status_parts(updates)
    return parts.select(
        "flight_id",
        normalized_status(F.col("latest.status")).alias("status"),
        F.col("latest._event_time").alias("status_time"),
        F.col("latest._update_id").alias("update_id"),
        F.col("latest_delay.delay_minutes").alias("latest_delay_minutes"),
        F.col("messages"),
    )


def update_dedup(updates: DataFrame) -> DataFrame:
    """Each message once, with the number of times it was delivered."""
    return updates.groupBy(*UPDATE_COLUMNS).agg(F.count(F.lit(1)).alias("deliveries"))


def late_update_report(updates: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per source and receive day: distinct messages, late, early and without event time."""
    messages = updates.groupBy("update_id").agg(
        F.max("source").alias("source"),
        F.max("event_time").alias("event_time"),
        F.max("received_at").alias("received_at"),
    )
    late = F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    early = F.col("received_at") < F.col("event_time")
    return messages.groupBy("source", F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late"),
        F.sum(F.coalesce(early, F.lit(False)).cast("long")).alias("early"),
        F.sum(F.col("event_time").isNull().cast("long")).alias("no_event_time"),
    )


# Progress stage of each normalized status; statuses outside the progression
# (delayed, cancelled, diverted, unknown text) carry no stage.
STATUS_STAGES = {"scheduled": 1, "boarding": 2, "departed": 3, "airborne": 4, "landed": 5, "arrived": 6}


def status_sequence_audit(updates: DataFrame) -> DataFrame:
    """Flights whose staged statuses, in message order, step backwards.

    Messages are ordered per flight like the latest status (event time, NULL
    first, then receive time, then id). A message steps backwards when some
    earlier message of its flight reached a higher stage. Instead of a
    per-flight window over raw messages, the earliest message reaching each
    stage is aggregated per flight (a partially aggregated min) and joined
    back to the messages; adaptive execution splits the join for a flight
    with very many messages. One row per flight with at least one backward
    step.
    """
    stage = F.lit(None).cast("int")
    norm = normalized_status(F.col("status"))
    for name, value in STATUS_STAGES.items():
        stage = F.when(norm == name, F.lit(value)).otherwise(stage)
    order = F.struct(
        F.col("event_time").isNotNull().alias("_has_time"), F.col("event_time").alias("_t"),
        F.col("received_at").alias("_r"), F.col("update_id").alias("_u"),
    )
    messages = (
        updates.select("flight_id", "update_id", stage.alias("stage"), order.alias("ord"))
        .where(F.col("stage").isNotNull())
        .dropDuplicates(["update_id"])
    )
    top = max(STATUS_STAGES.values())
    reached = messages.groupBy("flight_id").agg(
        *[F.min(F.when(F.col("stage") >= k, F.col("ord"))).alias(f"_first{k}") for k in range(2, top + 1)]
    )
    higher_first = F.lit(None)
    for k in range(top, 1, -1):
        higher_first = F.when(F.col("stage") == k - 1, F.col(f"_first{k}")).otherwise(higher_first)
    joined = messages.join(reached, "flight_id")
    back = F.coalesce(higher_first < F.col("ord"), F.lit(False))
    return joined.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("staged_messages"),
        F.sum(back.cast("long")).alias("backward_steps"),
        F.max("stage").alias("highest_stage"),
    ).where(F.col("backward_steps") > 0)

def feed_source_latency(updates: DataFrame) -> DataFrame:
    """Per feed source and receive day: messages with an event time, and the
    exact median and 95th percentile (nearest rank) of the receive delay in
    whole seconds (floor of received_at minus event_time; negative under
    clock skew).

    Delays are first counted per (source, day, second); a running sum over
    that histogram locates the ranks, so no group's values are ever gathered.
    """
    messages = updates.where(F.col("event_time").isNotNull()).dropDuplicates(["update_id"])
    micros = F.unix_micros(utc_instant(F.col("received_at"))) - F.unix_micros(utc_instant(F.col("event_time")))
    delay_s = F.floor(micros / F.lit(1_000_000)).cast("long")
    hist = messages.groupBy(
        "source", F.to_date("received_at").alias("received_date"), delay_s.alias("delay_s")
    ).agg(F.count(F.lit(1)).alias("n"))
    w_cum = Window.partitionBy("source", "received_date").orderBy("delay_s").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("source", "received_date")
    cum = hist.select("*", F.sum("n").over(w_cum).alias("cum"), F.sum("n").over(w_all).alias("total"))
    return cum.groupBy("source", "received_date").agg(
        F.first("total").cast("bigint").alias("messages"),
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * 50, F.col("delay_s"))).alias("p50_delay_s"),
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * 95, F.col("delay_s"))).alias("p95_delay_s"),
    )

def disruption_by_airport(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Per departure airport and month: flights, flights with a status, and the
    shares whose latest status is cancelled or diverted.

    The latest status is one row per flight id, so the left join adds no
    rows; adaptive execution splits it if one id carries many fact rows.
    """
    latest = flight_status_latest(updates).select(F.col("flight_id").alias("_fid"), F.col("status").alias("_status"))
    rows = fact.where(
        F.col("flight_id").isNotNull() & F.col("departure_airport").isNotNull() & F.col("dep_timestamp").isNotNull()
    )
    joined = rows.join(latest, rows["flight_id"] == latest["_fid"], "left")
    status = F.col("_status")
    out = joined.groupBy("departure_airport", "flight_year", "flight_month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("_fid").alias("with_status"),
        F.sum((status == "cancelled").cast("long")).alias("cancelled"),
        F.sum((status == "diverted").cast("long")).alias("diverted"),
    )
    return out.select(
        "*",
        (F.coalesce(F.col("cancelled"), F.lit(0)) / F.col("flights")).alias("cancel_share"),
        (F.coalesce(F.col("diverted"), F.lit(0)) / F.col("flights")).alias("divert_share"),
    ).select("departure_airport", "flight_year", "flight_month", "flights", "with_status",
             F.coalesce("cancelled", F.lit(0)).alias("cancelled"), F.coalesce("diverted", F.lit(0)).alias("diverted"),
             "cancel_share", "divert_share")

# Departure delay (minutes) above which a flight counts as late.
LATE_DEPARTURE_MINUTES = 15


def carrier_delay_recovery(fact: DataFrame, updates: DataFrame, late_minutes: int = LATE_DEPARTURE_MINUTES) -> DataFrame:
    """Per carrier: late flights (delay above ``late_minutes``) that have a feed
    delay estimate, and the share whose latest estimate is smaller than the
    recorded departure delay (time made up after departure).

    The latest estimate is one row per flight id, so the join adds no rows.
    """
    latest = flight_status_latest(updates).select(
        F.col("flight_id").alias("_fid"), F.col("latest_delay_minutes").alias("_estimate")
    ).where(F.col("_estimate").isNotNull())
    late = fact.where(
        F.col("airline_code").isNotNull() & F.col("flight_id").isNotNull() & (F.col("delay_minutes") > late_minutes)
    )
    joined = late.join(latest, late["flight_id"] == latest["_fid"], "inner")
    recovered = (F.col("_estimate") < F.col("delay_minutes")).cast("long")
    return joined.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("late_with_estimate"),
        F.sum(recovered).alias("recovered"),
    ).select("*", (F.col("recovered") / F.col("late_with_estimate")).alias("recovery_share"))

# Reference SQL (DuckDB dialect) for the feed queries.
FLIGHT_STATUS_LATEST_SQL = """
WITH m AS (SELECT DISTINCT * FROM flight_updates),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id
        ORDER BY event_time DESC NULLS LAST, received_at DESC, update_id DESC) AS rn
    FROM m
),
delays AS (
    SELECT flight_id, delay_minutes, row_number() OVER (PARTITION BY flight_id
        ORDER BY event_time DESC NULLS LAST, received_at DESC, update_id DESC) AS rn
    FROM m WHERE delay_minutes IS NOT NULL
),
counts AS (SELECT flight_id, count(DISTINCT update_id) AS messages FROM m GROUP BY flight_id)
SELECT r.flight_id, lower(trim(r.status)) AS status, r.event_time AS status_time, r.update_id,
       d.delay_minutes AS latest_delay_minutes, c.messages
FROM ranked r
JOIN counts c ON c.flight_id = r.flight_id
LEFT JOIN delays d ON d.flight_id = r.flight_id AND d.rn = 1
WHERE r.rn = 1
"""

UPDATE_DEDUP_SQL = """
SELECT update_id, flight_id, status, delay_minutes, source, event_time, received_at, count(*) AS deliveries
FROM flight_updates GROUP BY ALL
"""

LATE_UPDATE_REPORT_SQL = """
WITH m AS (SELECT DISTINCT update_id, source, event_time, received_at FROM flight_updates)
SELECT source, CAST(received_at AS DATE) AS received_date, count(*) AS messages,
       count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE received_at < event_time) AS early,
       count(*) FILTER (WHERE event_time IS NULL) AS no_event_time
FROM m GROUP BY ALL
"""

STATUS_SEQUENCE_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT flight_id, update_id, event_time, received_at,
             CASE lower(trim(status)) WHEN 'scheduled' THEN 1 WHEN 'boarding' THEN 2 WHEN 'departed' THEN 3
               WHEN 'airborne' THEN 4 WHEN 'landed' THEN 5 WHEN 'arrived' THEN 6 END AS stage
           FROM flight_updates),
s AS (SELECT *, max(stage) OVER (PARTITION BY flight_id ORDER BY event_time ASC NULLS FIRST, received_at, update_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM m WHERE stage IS NOT NULL)
SELECT flight_id, count(*) AS staged_messages, count(*) FILTER (WHERE stage < prior_max) AS backward_steps,
       max(stage) AS highest_stage
FROM s GROUP BY flight_id HAVING count(*) FILTER (WHERE stage < prior_max) > 0
"""

FEED_SOURCE_LATENCY_SQL = """
WITH m AS (SELECT DISTINCT update_id, source, event_time, received_at FROM flight_updates WHERE event_time IS NOT NULL),
d AS (SELECT source, CAST(received_at AS DATE) AS received_date,
             CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay_s FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY source, received_date ORDER BY delay_s) AS rn,
             count(*) OVER (PARTITION BY source, received_date) AS n FROM d)
SELECT source, received_date, max(n) AS messages,
       min(delay_s) FILTER (WHERE rn * 100 >= n * 50) AS p50_delay_s,
       min(delay_s) FILTER (WHERE rn * 100 >= n * 95) AS p95_delay_s
FROM r GROUP BY source, received_date
"""

DISRUPTION_BY_AIRPORT_SQL = f"""
WITH s AS ({FLIGHT_STATUS_LATEST_SQL}),
fact AS ({FACT_FLIGHTS_SQL}),
j AS (SELECT f.departure_airport, f.flight_year, f.flight_month, s.flight_id AS sid, s.status
      FROM fact f LEFT JOIN s ON f.flight_id = s.flight_id
      WHERE f.flight_id IS NOT NULL AND f.departure_airport IS NOT NULL AND f.dep_timestamp IS NOT NULL)
SELECT departure_airport, flight_year, flight_month, count(*) AS flights, count(sid) AS with_status,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled, count(*) FILTER (WHERE status = 'diverted') AS diverted,
       count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_share,
       count(*) FILTER (WHERE status = 'diverted') / count(*) AS divert_share
FROM j GROUP BY ALL
"""

CARRIER_DELAY_RECOVERY_SQL = f"""
WITH s AS ({FLIGHT_STATUS_LATEST_SQL}),
fact AS ({FACT_FLIGHTS_SQL})
SELECT f.airline_code, count(*) AS late_with_estimate,
       count(*) FILTER (WHERE s.latest_delay_minutes < f.delay_minutes) AS recovered,
       count(*) FILTER (WHERE s.latest_delay_minutes < f.delay_minutes) / count(*) AS recovery_share
FROM fact f JOIN s ON f.flight_id = s.flight_id
WHERE f.airline_code IS NOT NULL AND f.delay_minutes > 15 AND s.latest_delay_minutes IS NOT NULL
GROUP BY f.airline_code
"""
