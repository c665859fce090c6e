"""Consolidation jobs: booking topics -> one stream of upcoming, airline-tagged flights.

The plan per topic is scan -> decode -> future-arrival filter -> projection,
all fused into one stage; the feeds meet in a union. The only shuffle is the
one that collapses records landed twice at the same position, and it runs on
the narrowed rows after the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import json_payloads as J
from contrail.functions.times import format_iso_millis, parse_time
from contrail.operators.transforms import future_arrivals, to_flights, union_feeds
from contrail.plans import sql_fragments as S
from contrail.plans import table_path
from contrail.schemas import AIRLINE_BY_TOPIC, FLIGHT_FIELDS
from contrail.sources.topics import decode_bookings, decode_flights, one_per_position, quarantine, read_topic_table

# The reference time of the consolidation reports: flights arriving after it are upcoming.
AS_OF = "2026-09-01 00:00:00"

BOOKING_TOPICS = ("skyone_topic", "sunset_topic")

FLIGHT_OUTPUT = ["partition", "offset", "event_time", *FLIGHT_FIELDS]


def consolidate(feeds: dict[str, DataFrame], as_of: str | Column | None = None, count_rejects: bool = False) -> DataFrame:
    """Future flights of several airlines' booking feeds as one Flight frame.

    ``feeds`` maps an airline name to its topic frame (batch or streaming).
    Passing the same frame under two names reproduces a doubled feed, which is
    occasionally useful to replay one airline under another tag. With
    ``count_rejects`` each feed reports its unreadable and past arrivals as an
    observed metric named ``rejected_arrivals_<airline>``.
    """
    tagged = []
    for airline, topic_df in feeds.items():
        bookings = decode_bookings(topic_df, fields=tuple(f for f in FLIGHT_FIELDS if f != "airline"))
        rejects = f"rejected_arrivals_{airline.lower()}" if count_rejects else None
        tagged.append(to_flights(future_arrivals(bookings, as_of, rejects), airline, keep=("topic", "partition", "offset", "event_time")))
    return union_feeds(tagged)


def booking_feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Both airlines' booking topics of a landed folder, keyed by airline."""
    return {AIRLINE_BY_TOPIC[t.removesuffix("_topic")]: read_topic_table(spark, table_path(base, t)) for t in BOOKING_TOPICS}


def consolidate_flights(spark: SparkSession, base: str, as_of: str | None = AS_OF) -> DataFrame:
    """Upcoming flights of both airlines, one row per source record, tagged by airline."""
    flights = consolidate(booking_feeds(spark, base), as_of)
    return one_per_position(flights).select(*FLIGHT_OUTPUT)


def decode_booking_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed Booking rows of both JSON booking topics with position and event time."""
    frames = [decode_bookings(read_topic_table(spark, table_path(base, t))) for t in BOOKING_TOPICS]
    return one_per_position(union_feeds(frames))


def decode_flight_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed Flight rows of the flight topic; the older ``confirmation`` name is accepted."""
    flights = decode_flights(read_topic_table(spark, table_path(base, "flight_topic")))
    return one_per_position(flights).select(*FLIGHT_OUTPUT)


def format_times(spark: SparkSession, base: str) -> DataFrame:
    """Departure and arrival of each SkyOne booking as ISO-8601 text with milliseconds."""
    bookings = decode_bookings(read_topic_table(spark, table_path(base, "skyone_topic")), fields=("departure_time", "arrival_time"))
    return one_per_position(bookings).select(
        "partition",
        "offset",
        "departure_time",
        format_iso_millis(parse_time(F.col("departure_time"))).alias("departure_iso"),
        "arrival_time",
        format_iso_millis(parse_time(F.col("arrival_time"))).alias("arrival_iso"),
    )


def quarantine_bad_records(spark: SparkSession, base: str) -> DataFrame:
    """Booking and flight records whose payload cannot be decoded, with the reason."""
    frames = [quarantine(read_topic_table(spark, table_path(base, t))) for t in (*BOOKING_TOPICS, "flight_topic")]
    return union_feeds(frames)


def encode_flight_json(spark: SparkSession, base: str) -> DataFrame:
    """Decoded flights re-encoded as snake_case JSON, nulls written out."""
    flights = decode_flight_json(spark, base)
    return flights.select("partition", "offset", J.encode_json(*FLIGHT_FIELDS).alias("value"))


_FUTURE = "{valid} > TIMESTAMP '2026-09-01 00:00:00'".format(valid=S.valid_time("arrival_time"))

CONSOLIDATE_FLIGHTS_SQL = f"""
SELECT partition, "offset", event_time, email_address, departure_time, departure_airport_code,
       arrival_time, arrival_airport_code, flight_number, confirmation_code, 'SkyOne' AS airline
FROM {S.decoded_bookings('skyone_topic')} WHERE {_FUTURE}
UNION ALL
SELECT partition, "offset", event_time, email_address, departure_time, departure_airport_code,
       arrival_time, arrival_airport_code, flight_number, confirmation_code, 'Sunset' AS airline
FROM {S.decoded_bookings('sunset_topic')} WHERE {_FUTURE}
"""

DECODE_BOOKING_JSON_SQL = f"""
SELECT * FROM {S.decoded_bookings('skyone_topic')}
UNION ALL
SELECT * FROM {S.decoded_bookings('sunset_topic')}
"""

DECODE_FLIGHT_JSON_SQL = f"""
SELECT partition, "offset", event_time, email_address, departure_time, departure_airport_code, arrival_time,
       arrival_airport_code, flight_number, confirmation_code, airline
FROM {S.decoded_flights('flight_topic')}
"""

FORMAT_TIMES_SQL = f"""
SELECT partition, "offset", departure_time,
       strftime({S.valid_time('departure_time')}, '%Y-%m-%dT%H:%M:%S.000') AS departure_iso,
       arrival_time,
       strftime({S.valid_time('arrival_time')}, '%Y-%m-%dT%H:%M:%S.000') AS arrival_iso
FROM {S.decoded_bookings('skyone_topic')}
"""

_QUARANTINE_ONE = """
SELECT topic, partition, "offset", "timestamp" AS event_time,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN try(json_type(try(decode(value)))) IS NULL THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM {records}
WHERE value IS NULL OR coalesce(try(json_type(try(decode(value)))), '') <> 'OBJECT'
"""

QUARANTINE_BAD_RECORDS_SQL = "\nUNION ALL\n".join(
    _QUARANTINE_ONE.format(records=S.RECORDS.format(t=t)) for t in ("skyone_topic", "sunset_topic", "flight_topic")
)
