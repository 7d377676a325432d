"""Column resolution for the two load profiles.

Flight downloads come in more than one layout. The *adaptive* (lenient)
profile inspects the source schema and maps it onto the canonical fact
columns by ordered alias lists, with positional and constant fallbacks; the
*staged* (strict) profile needs canonical names and only resolves the airport
key and the block-time column.

Candidates are matched case-sensitively, the first present one wins. A
"required" name is looked up case-insensitively, as Spark's analyzer binds it.
Every positional or constant fallback is recorded, and all missing required
columns are reported together in one error.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

log = logging.getLogger(__name__)

# Delay-cause columns summed into the delay when the cause layout is detected.
DELAY_CAUSE_COLUMNS = (
    "DELAY_DUE_CARRIER",
    "DELAY_DUE_LATE_AIRCRAFT",
    "DELAY_DUE_NAS",
    "DELAY_DUE_SECURITY",
    "DELAY_DUE_WEATHER",
)

# Imputed values used when the lenient profile finds no passenger or revenue column.
DEFAULT_PASSENGERS = 150
DEFAULT_REVENUE_USD = 25000.0


class MissingColumnsError(ValueError):
    """Raised when required source columns are absent; lists all of them."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = list(missing)
        super().__init__(f"{source}: missing required column(s): {', '.join(self.missing)}")


@dataclass
class Resolution:
    """Source column (or constant) chosen for each canonical field."""

    columns: dict[str, str | None] = field(default_factory=dict)
    constants: dict[str, object] = field(default_factory=dict)
    delay_causes: tuple[str, ...] = ()
    fallbacks: list[str] = field(default_factory=list)

    def note(self, message: str) -> None:
        self.fallbacks.append(message)
        log.warning("column fallback: %s", message)


def _first_present(columns: list[str], candidates: tuple[str, ...]) -> str | None:
    for c in candidates:
        if c in columns:
            return c
    return None


def _required(columns: list[str], name: str, missing: list[str]) -> str:
    lowered = {c.lower(): c for c in columns}
    actual = lowered.get(name.lower())
    if actual is None:
        missing.append(name)
        return name
    return actual


def resolve_adaptive_flights(columns: list[str], overrides: dict[str, str] | None = None) -> Resolution:
    """Map a flights schema onto the lenient fact's source fields."""
    overrides = overrides or {}
    res = Resolution()
    missing: list[str] = []

    def pick(target, candidates, required=None):
        if target in overrides:
            return overrides[target]
        hit = _first_present(columns, candidates)
        if hit is not None or required is None:
            return hit
        return _required(columns, required, missing)

    fid = overrides.get("flight_id") or ("flight_id" if "flight_id" in columns else None)
    if fid is None:
        if not columns:
            missing.append("flight_id")
        else:
            fid = columns[0]
            res.note(f"flight_id taken from the first column {fid!r}")
    res.columns["flight_id"] = fid
    res.columns["airline_code"] = pick("airline_code", ("airline_code", "AIRLINE"), "airline")
    fnum = pick("flight_number", ("flight_number", "FLIGHT_NUMBER"))
    if fnum is None:
        fnum = fid
        res.note(f"flight_number taken from the flight_id column {fid!r}")
    res.columns["flight_number"] = fnum
    res.columns["departure_airport"] = pick("departure_airport", ("ORIGIN", "origin"), "departure_airport")
    res.columns["arrival_airport"] = pick("arrival_airport", ("DEST", "dest"), "arrival_airport")

    if "delay_minutes" not in overrides and "DELAY_DUE_CARRIER" in columns:
        res.delay_causes = tuple(_required(columns, c, missing) for c in DELAY_CAUSE_COLUMNS)
        res.columns["delay_minutes"] = None
    else:
        res.columns["delay_minutes"] = pick("delay_minutes", (), "delay_minutes")

    pax = pick("passengers_boarded", ("passengers", "passengers_boarded"))
    if pax is None:
        res.constants["passengers_boarded"] = DEFAULT_PASSENGERS
        res.note(f"passengers_boarded set to the constant {DEFAULT_PASSENGERS}")
    res.columns["passengers_boarded"] = pax
    rev = pick("ticket_revenue_usd", ("revenue", "ticket_revenue_usd"))
    if rev is None:
        res.constants["ticket_revenue_usd"] = DEFAULT_REVENUE_USD
        res.note(f"ticket_revenue_usd set to the constant {DEFAULT_REVENUE_USD}")
    res.columns["ticket_revenue_usd"] = rev
    res.columns["distance_km"] = pick("distance_km", ("DISTANCE", "distance"), "distance_km")

    dep = pick("scheduled_departure", ("scheduled_departure", "departure_time"))
    if dep is None and columns:
        dep = columns[min(len(columns) - 1, 3)]
        res.note(f"departure time taken from column position {min(len(columns) - 1, 3) + 1} ({dep!r})")
    elif dep is None:
        missing.append("scheduled_departure")
    res.columns["scheduled_departure"] = dep

    if missing:
        raise MissingColumnsError("flights", missing)
    return res


def resolve_adaptive_airport_key(columns: list[str], override: str | None = None) -> str:
    """Airport code column of the lenient profile: IATA, iata_code, else id."""
    if override:
        return override
    hit = _first_present(columns, ("IATA", "iata_code"))
    if hit:
        return hit
    missing: list[str] = []
    key = _required(columns, "id", missing)
    if missing:
        raise MissingColumnsError("airports", missing)
    return key


def resolve_staged_airport_key(columns: list[str]) -> str:
    """Airport code column of the strict profile: IATA, else iata_code."""
    if "IATA" in columns:
        return "IATA"
    missing: list[str] = []
    key = _required(columns, "iata_code", missing)
    if missing:
        raise MissingColumnsError("airports", missing)
    return key


# Canonical flight columns the strict profile reads by name.
STAGED_REQUIRED_FLIGHT_COLUMNS = (
    "flight_id",
    "airline_code",
    "departure_airport",
    "arrival_airport",
    "scheduled_departure",
    "delay_minutes",
    "passengers_boarded",
    "ticket_revenue_usd",
    "distance_km",
)


def resolve_staged_flights(columns: list[str]) -> dict[str, str]:
    """Check the strict profile's canonical columns; resolve the block-time column."""
    missing: list[str] = []
    found = {c: _required(columns, c, missing) for c in STAGED_REQUIRED_FLIGHT_COLUMNS}
    if "flight_duration_minutes" in columns:
        found["duration"] = "flight_duration_minutes"
    else:
        found["duration"] = _required(columns, "flight_duration_min", missing)
    if missing:
        raise MissingColumnsError("flights", missing)
    return found


# Airport attributes each profile copies onto the fact.
ADAPTIVE_AIRPORT_FIELDS = {"dep": ("city", "country"), "arr": ("city", "country")}
STAGED_AIRPORT_FIELDS = {"dep": ("iata", "city", "country", "region"), "arr": ("iata", "city", "country")}
