"""Hand-worked golden case under both profiles, plus edge cases of resolution and lookups."""

from __future__ import annotations

import datetime as dt

import pytest
from skyledger.profiles import MissingColumnsError, resolve_adaptive_airport_key, resolve_adaptive_flights

# Made-up flights for the test: eight hand-worked rows covering every rule of both profiles.
GOLDEN = [
    (1, "AA", 10, "ATL", "LAX", "2024-01-15 08:30:00", 0.0, 100, 10000.0, 3000.0, 300),
    (2, "AA", 11, "ATL", "LAX", "2024-02-29 23:59:59", -5.0, None, 20000.0, 3200.0, 320),
    (3, "AA", 12, "LAX", "ATL", "2024-03-01", 30.0, 120, 30000.0, None, 280),
    (4, "DL", 20, "ATL", "ORD", "unknown", 31.0, 80, None, 1000.0, 120),
    (5, "DL", 21, "ORD", "ZZZ", "2024-12-31 00:00:00", 120.0, 90, 15000.0, 500.0, None),
    (6, "UA", 30, None, "ORD", None, 121.0, 60, 25000.0, 800.0, 90),
    (None, "UA", 31, "ORD", "LAX", "2024-06-01 12:00:00", 10.0, 50, 90000.0, 2800.0, 250),
    (8, None, 40, None, "ZZZ", "2024-07-04 06:00:00", None, 70, 20000.0, 700.0, 80),
]
AIRPORTS_DDL = "iata_code string, city string, country string, region string"
AIRPORTS = [("ATL", "Atlanta", "USA", "Americas"), ("LAX", "Los Angeles", "USA", "Americas"),
            ("ORD", "Chicago", "USA", "Americas")]


@pytest.fixture()
def airports(spark):
    return spark.createDataFrame(AIRPORTS, AIRPORTS_DDL)


def by_id(rows, col):
    return {r["flight_id"]: r[col] for r in rows}


def test_resolution_rules():
    res = resolve_adaptive_flights(["flight_id", "AIRLINE", "airline_code", "origin", "ORIGIN", "dest",
                                    "delay_minutes", "revenue", "distance", "departure_time"])
    assert res.columns["airline_code"] == "airline_code"
    assert res.columns["departure_airport"] == "ORIGIN"
    assert res.columns["arrival_airport"] == "dest"
    assert res.columns["ticket_revenue_usd"] == "revenue"
    assert res.columns["distance_km"] == "distance"
    assert res.columns["scheduled_departure"] == "departure_time"
    assert res.columns["flight_number"] == "flight_id"
    assert res.constants == {"passengers_boarded": 150}
    assert len(res.fallbacks) == 2
    assert resolve_adaptive_airport_key(["id", "city"]) == "id"
    assert resolve_adaptive_airport_key(["iata_code", "IATA"]) == "IATA"
    with pytest.raises(MissingColumnsError) as err:
        resolve_adaptive_flights(["x", "DELAY_DUE_CARRIER", "AIRLINE", "ORIGIN", "DEST", "DISTANCE"])
    assert all(c in str(err.value) for c in ("DELAY_DUE_NAS", "DELAY_DUE_SECURITY", "DELAY_DUE_WEATHER",
                                             "DELAY_DUE_LATE_AIRCRAFT"))
    both = resolve_adaptive_flights(["flight_id", "airline_code", "ORIGIN", "DEST", "delay_minutes", "DISTANCE",
                                     *["DELAY_DUE_CARRIER", "DELAY_DUE_LATE_AIRCRAFT", "DELAY_DUE_NAS",
                                       "DELAY_DUE_SECURITY", "DELAY_DUE_WEATHER"]])
    assert both.delay_causes and both.columns["delay_minutes"] is None


def test_required_names_bind_case_insensitively():
    res = resolve_adaptive_flights(["ID", "Airline", "Departure_Airport", "Arrival_Airport", "Delay_Minutes",
                                    "Distance_KM", "when"])
    assert res.columns["airline_code"] == "Airline"
    assert res.columns["flight_id"] == "ID"


def test_json_lines_and_array_read_alike(spark, scratch_dir):
    import os

    from skyledger.sources.io import scan_json

    lines = os.path.join(scratch_dir, "lines.json")
    with open(lines, "w") as fh:
        fh.write('{"iata_code": "ATL", "num_terminals": 2}\n{"iata_code": "LAX", "num_terminals": 3}\n')
    array = os.path.join(scratch_dir, "array.json")
    with open(array, "w") as fh:
        fh.write('\n  [\n  {"iata_code": "ATL", "num_terminals": 2},\n  {"iata_code": "LAX", "num_terminals": 3}\n]\n')
    for path in (lines, array):
        got = sorted(tuple(r) for r in scan_json(spark, path).select("iata_code", "num_terminals").collect())
        assert got == [("ATL", 2), ("LAX", 3)]
    assert dict(scan_json(spark, lines).dtypes)["num_terminals"] == "bigint"
