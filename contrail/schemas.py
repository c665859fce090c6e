"""Record shapes used across the library.

Booking is one airline reservation, Flight the airline-tagged subset that
the consolidated stream carries, FlyerStats the per-flyer running totals.
Topic tables hold broker records in the shape Spark's Kafka source returns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Booking fields in their declared order.
BOOKING_FIELDS = (
    "email_address",
    "departure_time",
    "departure_airport_code",
    "arrival_time",
    "arrival_airport_code",
    "flight_duration",
    "flight_number",
    "confirmation_code",
    "ticket_price",
    "aircraft",
    "booking_agency_email",
)

# Flight fields in their declared order.
FLIGHT_FIELDS = (
    "email_address",
    "departure_time",
    "departure_airport_code",
    "arrival_time",
    "arrival_airport_code",
    "flight_number",
    "confirmation_code",
    "airline",
)

FLYER_STATS_FIELDS = ("email_address", "total_flight_duration", "number_of_flights")

# The upsert key of the airline lake tables.
BOOKING_KEY = ("email_address", "departure_airport_code", "arrival_airport_code")

PRICE_TYPE = T.DecimalType(10, 2)

BOOKING = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "flight_duration" else PRICE_TYPE if name == "ticket_price" else T.StringType())
        for name in BOOKING_FIELDS
    ]
)

FLIGHT = T.StructType([T.StructField(name, T.StringType()) for name in FLIGHT_FIELDS])

FLYER_STATS = T.StructType(
    [
        T.StructField("email_address", T.StringType()),
        T.StructField("total_flight_duration", T.LongType()),
        T.StructField("number_of_flights", T.LongType()),
    ]
)

# Broker record columns, as Spark's Kafka source exposes them.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Airline names by booking topic.
AIRLINE_BY_TOPIC = {"skyone": "SkyOne", "sunset": "Sunset"}

# The source position that identifies one broker record.
POSITION = ("topic", "partition", "offset")
