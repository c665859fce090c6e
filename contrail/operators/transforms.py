"""Row-wise operators: filters, projections and the feed union.

None of these shuffle: on a stream they run inside one micro-batch stage, and
in batch they fuse with the scan into one whole-stage-codegen span.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from contrail.functions.times import as_of_column, minutes_between, parse_time
from contrail.schemas import BOOKING, FLIGHT_FIELDS

# Flight fields a booking supplies; the airline tag is added.
FLIGHT_COLUMNS = [f for f in FLIGHT_FIELDS if f != "airline"]


def future_arrivals(df: DataFrame, as_of: str | Column | None = None, rejects: Observation | str | None = None) -> DataFrame:
    """Keep rows whose arrival time is valid and strictly later than ``as_of``.

    ``as_of`` is UTC wall-clock text, a column, or None for the current time
    (fixed per query, or per micro-batch on a stream). Null or malformed
    arrival times are dropped; pass an ``Observation`` (batch) or a metric
    name (stream, reported in each progress as ``observedMetrics``) to count
    them, with the past arrivals, as the job runs.
    """
    arrival = parse_time(F.col("arrival_time"))
    if rejects is not None:
        df = df.observe(
            rejects,
            F.count(F.when(arrival.isNull(), True)).alias("unreadable_arrivals"),
            F.count(F.when(arrival <= as_of_column(as_of), True)).alias("past_arrivals"),
        )
    return df.where(arrival > as_of_column(as_of))


def to_flights(df: DataFrame, airline: str | Column, keep: Iterable[str] = ()) -> DataFrame:
    """Booking rows -> Flight rows tagged with ``airline``; ``keep`` carries extra columns."""
    tag = F.lit(airline) if isinstance(airline, str) else airline
    return df.select(*keep, *FLIGHT_COLUMNS, tag.alias("airline"))


def union_feeds(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name: duplicates stay and no order is promised."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def require_fields(df: DataFrame, fields: Iterable[str] = ("email_address", "departure_time", "arrival_time")) -> DataFrame:
    """Drop rows with a null in any of ``fields``."""
    return df.dropna(how="any", subset=list(fields))


def require_complete(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any listed payload column."""
    return df.dropna(how="any", subset=list(fields))


def project_except(df: DataFrame, drop: Iterable[str], add: Mapping[str, Column] | None = None, names: Iterable[str] | None = None) -> DataFrame:
    """Keep every column not in ``drop``, append ``add``, then rename by position."""
    out = df.drop(*drop)
    for name, col in (add or {}).items():
        out = out.withColumn(name, col)
    if names is not None:
        out = out.toDF(*names)
    return out


def conform_bookings(df: DataFrame) -> DataFrame:
    """Put Booking fields in declared order and types; prices as DECIMAL(10,2).

    A value that does not convert, such as a price too large for the type,
    becomes null rather than failing the job; a missing field is null.
    """
    cols = [
        (F.col(field.name).try_cast(field.dataType) if field.name in df.columns else F.lit(None).cast(field.dataType)).alias(field.name)
        for field in BOOKING.fields
    ]
    return df.select(*[c for c in df.columns if c not in BOOKING.fieldNames()], *cols)


def flight_minutes(df: DataFrame, on_error: str = "zero", wrap_day: bool = False) -> DataFrame:
    """Flights -> ``(email_address, total_flight_duration, number_of_flights)`` plus carried columns.

    ``on_error="zero"``: rows need an email and both times present; a time that
    cannot be read gives 0 minutes and 0 flights, so the row still counts as
    present. ``on_error="fail"``: every row must have two valid times, and the
    job fails on the first row that does not, naming its values.
    """
    dep = parse_time(F.col("departure_time"))
    arr = parse_time(F.col("arrival_time"))
    minutes = minutes_between(dep, arr, wrap_day=wrap_day)
    carried = [c for c in df.columns if c not in FLIGHT_FIELDS]
    if on_error == "fail":
        bad = dep.isNull() | arr.isNull()
        message = F.concat(
            F.lit("unusable flight time: departure_time="),
            F.coalesce(F.col("departure_time"), F.lit("null")),
            F.lit(", arrival_time="),
            F.coalesce(F.col("arrival_time"), F.lit("null")),
        )
        # The check is a filter, so no projection or count can prune it away.
        checked = df.where(F.when(bad, F.raise_error(message)).isNull())
        return checked.select(*carried, "email_address", minutes.alias("total_flight_duration"), F.lit(1).cast("long").alias("number_of_flights"))
    if on_error != "zero":
        raise ValueError("on_error must be 'zero' or 'fail'")
    usable = dep.isNotNull() & arr.isNotNull()
    return require_fields(df).select(
        *carried,
        "email_address",
        F.when(usable, minutes).otherwise(F.lit(0)).cast("long").alias("total_flight_duration"),
        usable.cast("long").alias("number_of_flights"),
    )
