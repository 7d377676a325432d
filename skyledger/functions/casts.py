"""Type-aware lenient and strict casts.

Raw flight downloads arrive with inferred types that differ from file to file:
a delay can be an integer, a double, a decimal or text. A plain ``try_cast``
truncates ``12.7`` to 12 and turns ``'12.0'`` into NULL, so every helper here
branches on the *input* column type and builds one built-in expression. None of
them is a UDF; all stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted by the lenient departure-time rule: a year-month-day date with
# dash or slash and one- or two-digit fields, optionally followed by a time
# (space or T separator, seconds optional) and an optional zone suffix that is
# ignored (the written clock time is kept).
LENIENT_TIME_PATTERN = (
    r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)

# Text accepted by the strict departure-time rule: exactly yyyy-MM-dd HH:mm:ss.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def safe_int(c: Column, dtype: T.DataType) -> Column:
    """Cast to a 32-bit integer by rounding; NULL on junk, NaN or overflow.

    Doubles round half to even (12.5 -> 12, 13.5 -> 14). Text is trimmed, read
    as a decimal or exponent number and rounded half away from zero
    ('12.5' -> 13, '1e2' -> 100). Decimals also round half away from zero.
    Dates and timestamps give a typed NULL.
    """
    if isinstance(dtype, _INTEGRAL):
        return c.try_cast("int")
    if isinstance(dtype, _FRACTIONAL):
        return F.bround(c, 0).try_cast("int")
    if isinstance(dtype, T.DecimalType):
        return F.round(c, 0).try_cast("int")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int")
    if isinstance(dtype, T.StringType):
        return F.round(F.trim(c).try_cast("decimal(38,18)"), 0).try_cast("int")
    return F.lit(None).cast("int")


def safe_double(c: Column, dtype: T.DataType) -> Column:
    """Cast to double, NULL on junk; dates and timestamps give NULL."""
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(None).cast("double")
    if isinstance(dtype, T.StringType):
        return F.trim(c).try_cast("double")
    return c.try_cast("double")


# Zone suffix after a clock time, dropped so the written clock time is kept.
_ZONE_SUFFIX = r"(\d:\d{1,2})(?:Z|[+-]\d{2}(?::?\d{2})?)$"


def lenient_timestamp(c: Column, dtype: T.DataType) -> Column:
    """Parse a departure time leniently into a zone-less timestamp.

    Text is trimmed and must match ``LENIENT_TIME_PATTERN``; impossible
    dates (2025-02-30) and times (24:00, seconds 60) give NULL and a bare date
    is midnight. Numbers (an ``hhmm`` integer, epoch seconds) are never taken
    as times.

    Matching text is cast to ``timestamp_ntz`` with slashes read as dashes;
    Spark's cast accepts one- or two-digit fields, a space or ``T`` and a
    zone suffix, keeping the written clock time. Compact zone forms it does
    not accept (``+0200``, ``+02``) are dropped and the cast retried. The
    cast never consults the session time zone, so daylight-saving gaps
    cannot shift a clock time.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return c.cast("timestamp_ntz")
    if not isinstance(dtype, T.StringType):
        return F.lit(None).cast("timestamp_ntz")
    s = F.trim(c)
    dashed = F.translate(s, "/", "-")
    bare = F.regexp_replace(dashed, _ZONE_SUFFIX, "$1")
    parsed = F.coalesce(dashed.try_cast("timestamp_ntz"), bare.try_cast("timestamp_ntz"))
    return F.when(s.rlike(LENIENT_TIME_PATTERN), parsed)


def strict_timestamp(c: Column, dtype: T.DataType) -> Column:
    """Parse only exact ``yyyy-MM-dd HH:mm:ss`` text (valid date, nothing around it)."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return c.cast("timestamp_ntz")
    if not isinstance(dtype, T.StringType):
        return F.lit(None).cast("timestamp_ntz")
    return F.when(c.rlike(STRICT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def strict_date(c: Column) -> Column:
    """Parse only exact ``yyyy-MM-dd`` text into a date (valid date, nothing around it)."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), c.try_cast("date"))


def utc_instant(c: Column) -> Column:
    """The instant whose UTC clock reading equals a zone-less timestamp.

    Built from the timestamp's own fields, so the session time zone is never
    consulted: differences and watermarks over such instants follow the
    written clock times even across daylight-saving changes.
    """
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.extract(F.lit("SECOND"), c), F.lit("UTC")
    )


def time_parts(ts: Column) -> dict[str, Column]:
    """Year, month (1-12) and hour (0-23) of a timestamp; NULL stays NULL."""
    return {
        "flight_year": F.year(ts),
        "flight_month": F.month(ts),
        "departure_hour": F.hour(ts),
    }
