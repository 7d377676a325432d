"""Airport lookups joined onto flights.

Codes match as exact text: they are never trimmed, upper-cased or
de-duplicated, so an airport listed twice multiplies every flight touching it.
The lookup is broadcast after a row-count check, which keeps the fact build
free of shuffles: a flight scan, two hash probes, a projection. A lookup above
the limit is joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import MAX_BROADCAST_ROWS, fits_broadcast


def airport_roles(airports: DataFrame, key: str, prefix: str, fields: tuple[str, ...]) -> DataFrame:
    """Project the lookup for one role: ``_{prefix}_key`` plus ``{prefix}_{field}`` columns.

    The field ``iata`` stands for the key itself (``dep_iata``/``arr_iata``).
    """
    cols = [F.col(key).alias(f"_{prefix}_key")]
    for f in fields:
        src = key if f == "iata" else f
        cols.append(F.col(src).alias(f"{prefix}_{f}"))
    return airports.select(*cols)


def join_airport(
    flights: DataFrame,
    airports: DataFrame,
    code_col: str,
    key: str,
    prefix: str,
    fields: tuple[str, ...],
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join one airport role on exact code text; unmatched flights keep NULLs.

    ``broadcast`` is the result of a size check on ``airports``; when None the
    check is run here.
    """
    if broadcast is None:
        broadcast = fits_broadcast(airports, MAX_BROADCAST_ROWS)
    side = airport_roles(airports, key, prefix, fields)
    if broadcast:
        side = F.broadcast(side)
    joined = flights.join(side, F.col(code_col) == side[f"_{prefix}_key"], "left")
    return joined.drop(f"_{prefix}_key")


def join_both_airports(
    flights: DataFrame,
    airports: DataFrame,
    key: str,
    dep_fields: tuple[str, ...],
    arr_fields: tuple[str, ...],
    dep_col: str = "departure_airport",
    arr_col: str = "arrival_airport",
) -> DataFrame:
    """Departure then arrival lookup, sharing one size check of the airport list."""
    ok = fits_broadcast(airports, MAX_BROADCAST_ROWS)
    out = join_airport(flights, airports, dep_col, key, "dep", dep_fields, ok)
    return join_airport(out, airports, arr_col, key, "arr", arr_fields, ok)
