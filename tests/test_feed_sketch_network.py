"""Status feed against reference SQL; sketches within their error bounds;
network queries against plain-Python graph algorithms."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import numpy as np
import pytest

from skyledger.jobs import core, feed as fj
from skyledger.operators import feed

from .oracle import assert_same_rows, duck


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (fj.flight_status_latest, feed.FLIGHT_STATUS_LATEST_SQL),
        (fj.update_dedup, feed.UPDATE_DEDUP_SQL),
        (fj.late_update_report, feed.LATE_UPDATE_REPORT_SQL),
    ],
    ids=["flight_status_latest", "update_dedup", "late_update_report"],
)
def test_feed_matches_reference(spark, name, job, sql):
    d = folder(name)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_approx_distinct_routes_within_five_percent(spark):
    d = folder("sf0.01")
    got = {r["airline_code"]: r for r in fj.approx_distinct_routes_per_carrier(spark, d).collect()}
    exact = duck(d).execute(
        "SELECT airline_code, count(*), count(DISTINCT (departure_airport, arrival_airport)) FROM flights "
        "WHERE airline_code IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for code, n, routes in exact:
        assert got[code]["flights"] == n
        assert abs(got[code]["routes_estimate"] - routes) <= 0.05 * routes


def test_approx_quantiles_rank_error(spark):
    d = folder("sf0.01")
    got = fj.approx_delay_quantiles(spark, d).collect()
    fact = core.fact_flights(spark, d).where("airline_code IS NOT NULL").select("airline_code", "delay_minutes").toPandas()
    for r in got:
        delays = np.sort(fact[fact.airline_code == r["airline_code"]].delay_minutes.to_numpy())
        assert r["flights"] == len(delays)
        for p, v in ((0.5, r["p50_delay"]), (0.9, r["p90_delay"]), (0.99, r["p99_delay"])):
            lo = np.searchsorted(delays, v, "left") / len(delays)
            hi = np.searchsorted(delays, v, "right") / len(delays)
            assert v in delays
            assert lo - 0.01 <= p <= hi + 0.01


def test_heavy_hitters_bounds(spark):
    d = folder("sf0.01")
    got = {(r[0], r[1]): r[2] for r in fj.heavy_hitter_routes(spark, d).collect()}
    con = duck(d)
    n = con.execute("SELECT count(*) FROM flights").fetchall()[0][0]
    exact = con.execute(
        "SELECT departure_airport, arrival_airport, count(*) FROM flights "
        "WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    for a, b, c in exact:
        if c >= 0.003 * n:
            assert (a, b) in got
        if c < 0.0025 * n:
            assert (a, b) not in got
        if (a, b) in got:
            assert abs(got[(a, b)] - c) <= 0.0005 * n


def test_stratified_sample_is_repeatable_and_balanced(spark):
    d = folder("sf0.01")
    a = fj.stratified_flight_sample(spark, d)
    rows_a = sorted(map(str, a.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows_b = sorted(map(str, fj.stratified_flight_sample(spark, d).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows_a == rows_b
    per = defaultdict(int)
    for r in a.collect():
        assert r[1] is not None
        per[r[1]] += 1
    totals = duck(d).execute("SELECT airline_code, count(*) FROM flights WHERE airline_code IS NOT NULL GROUP BY 1").fetchall()
    for code, n in totals:
        assert abs(per.get(code, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def _edges(d):
    return duck(d).execute(
        "SELECT departure_airport, arrival_airport FROM flights "
        "WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL"
    ).fetchall()


def _nodes(d):
    rows = duck(d).execute(
        "SELECT departure_airport FROM flights WHERE departure_airport IS NOT NULL "
        "UNION SELECT arrival_airport FROM flights WHERE arrival_airport IS NOT NULL"
    ).fetchall()
    return sorted(r[0] for r in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_components_match_union_find(spark, name):
    d = folder(name)
    parent = {v: v for v in _nodes(d)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _edges(d):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["airport"]: (r["component"], r["component_size"]) for r in fj.airport_components(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pagerank_matches_dense_solve(spark, name):
    d = folder(name)
    nodes = _nodes(d)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in _edges(d):
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {row["airport"]: row["rank"] for row in fj.airport_pagerank(spark, d).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-8
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-8


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_min_legs_match_bfs(spark, name):
    d = folder(name)
    con = duck(d)
    hub = con.execute(
        "SELECT departure_airport FROM flights WHERE departure_airport IS NOT NULL "
        "GROUP BY 1 ORDER BY count(*) DESC, departure_airport LIMIT 1"
    ).fetchall()[0][0]
    adj = defaultdict(set)
    for a, b in _edges(d):
        adj[a].add(b)
    dist = {hub: 0}
    q = deque([hub])
    while q:
        v = q.popleft()
        for u in adj[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                q.append(u)
    got = {r["airport"]: r["legs"] for r in fj.min_legs_from_hub(spark, d).collect()}
    assert got == dist


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_network_and_heavy_hitters_match_reference_sql(spark, name):
    from skyledger.operators import network, sketches

    d = folder(name)
    con = duck(d)
    assert_same_rows(fj.airport_components(spark, d), con, network.AIRPORT_COMPONENTS_SQL)
    assert_same_rows(fj.min_legs_from_hub(spark, d), con, network.MIN_LEGS_FROM_HUB_SQL)
    assert_same_rows(fj.heavy_hitter_routes(spark, d), con, sketches.HEAVY_HITTER_ROUTES_SQL)
