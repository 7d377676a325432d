"""Approximate and sampled summaries of the flights.

All of them are single-pass aggregations with mergeable partial states
(HyperLogLog++, Greenwald-Khanna quantile summaries, counters), so a carrier
or route holding a large share of rows only ever contributes one partial
state per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ route counter; with 1% the
# estimate stays well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# A heavy-hitter route carries at least this share of all flight rows.
HEAVY_HITTER_SHARE = 0.003
# Fraction kept by the stratified sample.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20250101


def approx_distinct_routes_per_carrier(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct directed routes and exact rows per carrier."""
    rows = flights.where(
        F.col("airline_code").isNotNull() & F.col("departure_airport").isNotNull() & F.col("arrival_airport").isNotNull()
    )
    return rows.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct(F.struct("departure_airport", "arrival_airport"), rsd).cast("bigint").alias("routes_estimate"),
    )


def approx_delay_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per carrier."""
    rows = fact.where(F.col("airline_code").isNotNull())
    qs = F.percentile_approx("delay_minutes", list(QUANTILES), accuracy)
    agg = rows.groupBy("airline_code").agg(F.count(F.lit(1)).alias("flights"), qs.alias("_q"))
    return agg.select(
        "airline_code", "flights",
        *[F.col("_q")[i].cast("int").alias(f"p{int(round(q * 100))}_delay") for i, q in enumerate(QUANTILES)],
    )


def heavy_hitter_routes(flights: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Directed routes carrying at least ``share`` of all flight rows.

    The per-route counters are partially aggregated on the map side, so memory
    per task is bounded by the distinct routes it sees. A second scan, of no
    column, counts all rows.
    The counts are exact, so the estimate has no error.
    """
    total = flights.agg(F.count(F.lit(1))).scalar()
    routes = (
        flights.where(F.col("departure_airport").isNotNull() & F.col("arrival_airport").isNotNull())
        .groupBy("departure_airport", "arrival_airport")
        .agg(F.count(F.lit(1)).alias("flights_estimate"))
    )
    return routes.where(F.col("flights_estimate") >= F.lit(share) * total)


def stratified_flight_sample(
    flights: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Bernoulli sample of rows with a carrier code, each row kept with ``fraction``.

    A row is kept by a hash of the seed, its file and its place in the file, so the
    same seed on the same files returns the same rows however they are split into
    tasks. ``flights`` must come straight from files. Each carrier keeps its share in
    expectation, so no list of carriers is needed.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    kept = F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000))
    return flights.where(F.col("airline_code").isNotNull() & kept).select(*flights.columns)


# Reference SQL (DuckDB dialect): the exact heavy-hitter routes.
HEAVY_HITTER_ROUTES_SQL = """
SELECT departure_airport, arrival_airport, count(*) AS flights_estimate
FROM flights WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
GROUP BY ALL HAVING count(*) >= 0.003 * (SELECT count(*) FROM flights)
"""
