"""Measure rules of the two profiles: delays, imputed passengers and revenue, fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..profiles import DEFAULT_PASSENGERS, DEFAULT_REVENUE_USD
from .casts import safe_double, safe_int


def total_delay(causes: list[tuple[Column, T.DataType]]) -> Column:
    """Sum of delay causes, each cast to an integer first; NULL or junk counts 0.

    A sum that a 32-bit integer can't hold is junk, too, and gives 0.
    """
    parts = [F.coalesce(safe_int(c, t), F.lit(0)).cast("bigint") for c, t in causes]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.coalesce(total.try_cast("int"), F.lit(0))


def reported_delay(c: Column, dtype: T.DataType) -> Column:
    """A single delay column as an integer (rounded by type); NULL, NaN or junk is 0."""
    return F.coalesce(safe_int(c, dtype), F.lit(0)).cast("int")


def impute_passengers(c: Column | None, dtype: T.DataType | None, default: int = DEFAULT_PASSENGERS) -> Column:
    """Passengers as an integer; ``default`` when the column is absent, NULL or junk."""
    if c is None:
        return F.lit(default).cast("int")
    return F.coalesce(safe_int(c, dtype), F.lit(default)).cast("int")


def impute_revenue(c: Column | None, dtype: T.DataType | None, default: float = DEFAULT_REVENUE_USD) -> Column:
    """Revenue as a double; ``default`` when the column is absent, NULL or junk."""
    if c is None:
        return F.lit(float(default)).cast("double")
    return F.coalesce(safe_double(c, dtype), F.lit(float(default)))


def drop_null_ids(flights: DataFrame, id_col: str = "flight_id") -> DataFrame:
    """Rows with a flight id (strict profile)."""
    return flights.where(F.col(id_col).isNotNull())


def fill_zero_measures(flights: DataFrame, delay_col: str = "delay_minutes",
                       passengers_col: str = "passengers_boarded") -> DataFrame:
    """Missing (NULL or NaN) delay and passengers become 0 (strict profile)."""
    return flights.fillna({delay_col: 0, passengers_col: 0})
