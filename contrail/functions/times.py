"""Booking times: text ``yyyy-MM-dd HH:mm:ss`` with no zone, read as UTC wall clock.

All helpers are native column expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The only accepted shape of a booking time: zero-padded, no zone, no fraction.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Text -> TIMESTAMP_NTZ, or null unless the text is a real date and time.

    The shape check rejects unpadded fields and ISO ``T`` forms; the cast then
    rejects impossible dates such as February 30th and hours of 24.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def is_valid_time(c: Column | str) -> Column:
    """True when ``parse_time`` gives a value; false (never null) otherwise."""
    return parse_time(c).isNotNull()


def minutes_between(departure: Column, arrival: Column, wrap_day: bool = False) -> Column:
    """Signed whole minutes from ``departure`` to ``arrival``, cut toward zero.

    Both arguments are TIMESTAMP_NTZ. With ``wrap_day`` the difference is first
    taken modulo one day, as a seconds-of-day reading of the interval gives.
    """
    if wrap_day:
        seconds = (arrival - departure).cast("interval second").cast("long")
        return F.floor(F.pmod(seconds, F.lit(86400)) / 60).cast("long")
    return (arrival - departure).cast("interval minute").cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, independent of the session time zone."""
    return (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second").cast("long")


def format_iso_millis(ts: Column) -> Column:
    """TIMESTAMP_NTZ -> ``yyyy-MM-ddTHH:mm:ss.SSS`` text; null stays null."""
    text = ts.cast("string")
    return F.concat(F.translate(F.left(text, F.lit(19)), " ", "T"), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def format_time(df: DataFrame, name: str, iso_millis: bool = False) -> Column:
    """Column ``name`` of ``df`` as booking-time text, or ISO text with milliseconds.

    A column that already holds text passes through unchanged.
    """
    if isinstance(df.schema[name].dataType, T.StringType):
        return F.col(name)
    return format_iso_millis(F.col(name)) if iso_millis else F.left(F.col(name).cast("string"), F.lit(19))


def utc_now() -> Column:
    """The current UTC wall clock as TIMESTAMP_NTZ.

    ``current_timestamp`` is fixed for one query, or one micro-batch of a stream.
    """
    return F.convert_timezone(F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))


def as_of_column(as_of: str | Column | None) -> Column:
    """The comparison time for future-flight filters: text, a column or now."""
    if as_of is None:
        return utc_now()
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp_ntz")
    return as_of
