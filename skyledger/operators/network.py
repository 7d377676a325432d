"""The airport network: connected groups, PageRank and fewest legs from the hub.

Flights are first reduced to a weighted edge list (one row per airport pair),
whose size is bounded by the number of airport pairs, not by flights. The
iterative algorithms then run as ordinary DataFrame joins and aggregations
over nodes and edges. Lineage is cut with reliable checkpoints in the
session's checkpoint folder, so a lost executor recomputes at most a few
iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

# PageRank damping factor and stopping rule.
DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-9
# Iterations between checkpoints, after which the change is looked at.
PAGERANK_STEPS = 10


def _both_known(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("departure_airport").isNotNull() & F.col("arrival_airport").isNotNull())


def airport_nodes(flights: DataFrame) -> DataFrame:
    """Distinct non-NULL airport codes used as departure or arrival."""
    ends = flights.select(F.explode(F.array("departure_airport", "arrival_airport")).alias("airport"))
    return ends.where(F.col("airport").isNotNull()).distinct()


def weighted_edges(flights: DataFrame) -> DataFrame:
    """Directed (src, dst, w): flights from src to dst with both codes known."""
    return (
        _both_known(flights)
        .groupBy(F.col("departure_airport").alias("src"), F.col("arrival_airport").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def airport_components(flights: DataFrame) -> DataFrame:
    """Each airport with the smallest code of its connected group and the group size.

    Minimum-label propagation over undirected edges: every round each node
    takes the smallest label among itself and its neighbours; rounds stop
    when no label changes.
    """
    e = weighted_edges(flights).select("src", "dst")
    undirected = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = _checkpoint(undirected.where(F.col("src") != F.col("dst")).distinct())
    labels = _checkpoint(airport_nodes(flights).select("airport", F.col("airport").alias("component")))
    while True:
        offers = undirected.join(labels, undirected["src"] == labels["airport"]).select(
            F.col("dst").alias("airport"), F.col("component").alias("offer")
        )
        best = offers.groupBy("airport").agg(F.min("offer").alias("offer"))
        nxt = labels.join(best, "airport", "left").select(
            "airport", F.least("component", F.coalesce("offer", "component")).alias("component"),
            (F.col("offer") < F.col("component")).alias("_changed"),
        )
        nxt = _checkpoint(nxt)
        changed = nxt.where(F.col("_changed")).limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("airport", "component", "component_size")


def airport_pagerank(flights: DataFrame, damping: float = DAMPING, tol: float = PAGERANK_TOLERANCE) -> DataFrame:
    """PageRank of airports over flight-count weighted edges (self-loops excluded).

    r(v) = (1 - d)/N + d * (sum over a with W(a) > 0 of r(a) w(a, v) / W(a)
                            + sum over a with W(a) = 0 of r(a) / N).
    Power iteration from the uniform vector until the ranks change by less than
    ``tol`` in sum. Airports without departures hand their rank to all others
    alike, which only scales the ranks; so they are left out of the iteration and
    the ranks are scaled to sum to 1 at the end.
    """
    nodes = _checkpoint(airport_nodes(flights))
    e = weighted_edges(flights).where(F.col("src") != F.col("dst"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    # An edge of weight 0 to itself keeps every airport in each step, also one where nobody arrives.
    trans = _checkpoint(trans.unionByName(nodes.select(F.col("airport").alias("src"), F.col("airport").alias("dst"), F.lit(0.0).alias("p"))))
    base = (1 - damping) / max(nodes.count(), 1)

    def step(ranks: DataFrame) -> DataFrame:
        received = F.sum(F.col("rank") * F.col("p"))
        return (
            trans.join(ranks.select(F.col("airport").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("airport"))
            .agg((F.lit(base) + F.lit(damping) * received).alias("rank"))
        )

    ranks = _checkpoint(nodes.select("airport", F.lit(base).alias("rank")))
    while True:
        following = ranks
        for _ in range(PAGERANK_STEPS):
            following = step(following)
        following = _checkpoint(following)
        change = following.join(ranks.withColumnRenamed("rank", "_old"), "airport").agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = following
        if change is None or change < tol:
            break
    total = ranks.agg(F.sum("rank")).scalar()
    return ranks.select("airport", (F.col("rank") / total).alias("rank"))


def busiest_hub(flights: DataFrame) -> DataFrame:
    """One row: the departure code with the most rows, ties to the smallest code."""
    counts = (
        flights.where(F.col("departure_airport").isNotNull())
        .groupBy("departure_airport")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.orderBy(F.desc("n"), F.asc("departure_airport")).limit(1).select(
        F.col("departure_airport").alias("airport")
    )


def min_legs_from_hub(flights: DataFrame) -> DataFrame:
    """Fewest directed flight legs from the busiest hub to every reachable airport.

    Breadth-first search as repeated joins: each round extends the frontier
    along distinct directed edges and keeps airports not reached before.
    """
    edges = _checkpoint(weighted_edges(flights).select("src", "dst"))
    reached = _checkpoint(busiest_hub(flights).select("airport", F.lit(0).alias("legs")))
    frontier = reached
    for depth in count(1):
        step = (
            frontier.join(edges, frontier["airport"] == edges["src"])
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(depth).alias("legs"))
        )
        frontier = _checkpoint(step)
        if frontier.limit(1).count() == 0:
            break
        reached = _checkpoint(reached.unionByName(frontier))
    return reached


# Reference SQL (DuckDB dialect): reachability closures by recursive CTE.
AIRPORT_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
    SELECT departure_airport AS n FROM flights WHERE departure_airport IS NOT NULL
    UNION SELECT arrival_airport FROM flights WHERE arrival_airport IS NOT NULL
),
und AS (
    SELECT DISTINCT departure_airport AS s, arrival_airport AS d FROM flights
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
    UNION SELECT DISTINCT arrival_airport, departure_airport FROM flights
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
),
reach(a, b) AS (
    SELECT n, n FROM nodes
    UNION SELECT r.a, u.d FROM reach r JOIN und u ON u.s = r.b
)
SELECT a AS airport, min(b) AS component, count(*) AS component_size FROM reach GROUP BY a
"""

MIN_LEGS_FROM_HUB_SQL = """
WITH RECURSIVE hub AS (
    SELECT departure_airport AS airport FROM flights WHERE departure_airport IS NOT NULL
    GROUP BY departure_airport ORDER BY count(*) DESC, departure_airport LIMIT 1
),
edges AS (
    SELECT DISTINCT departure_airport AS s, arrival_airport AS d FROM flights
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
),
bound AS (SELECT count(DISTINCT s) + 1 AS n FROM edges),
walk(airport, legs) AS (
    SELECT airport, 0 FROM hub
    UNION SELECT e.d, w.legs + 1 FROM walk w JOIN edges e ON e.s = w.airport
    WHERE w.legs < (SELECT n FROM bound)
)
SELECT airport, CAST(min(legs) AS INTEGER) AS legs FROM walk GROUP BY airport
"""
