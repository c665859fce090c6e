"""Jobs over the framed Avro booking topic and Avro datasets.

Writer schemas come from the registry table. The reader schema is the
current booking schema, whose aliases map older field names (``confirmation``)
onto current ones (``confirmation_code``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions import avro_payloads as A
from contrail.functions import json_payloads as J
from contrail.functions.columns import computed_once
from contrail.operators.transforms import require_complete, union_feeds
from contrail.plans import sql_fragments as S
from contrail.plans import table_path
from contrail.plans.flyer_stats import flyer_stats
from contrail.schemas import BOOKING, BOOKING_FIELDS, FLIGHT_FIELDS
from contrail.session import new_run_dir
from contrail.sources.tables import write_keyed
from contrail.sources.topics import decode_bookings, one_per_position, read_topic_table

LOG = logging.getLogger(__name__)

# The registered booking schema that readers use, and the flyer-stats schema.
BOOKING_READER_SCHEMA_ID = 1002
FLYER_STATS_SCHEMA_ID = 1004

# Spark's Avro file source, addressed by class so no short-name registration is needed.
AVRO_FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Topics whose producer writes twice the value for every long and length; the others hold standard Avro.
DOUBLED_TOPICS = ("skyone_avro",)

BOOKING_OUTPUT = ["partition", "offset", "event_time", "schema_id", *BOOKING_FIELDS]


def registry(spark: SparkSession, base: str) -> dict[int, dict]:
    return A.load_registry(spark.read.parquet(table_path(base, "schema_registry")))


def avro_records(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """Every record of an Avro booking topic, one per position."""
    env = read_topic_table(spark, table_path(base, f"{topic}_topic")).select("topic", "partition", "offset", F.col("timestamp").alias("event_time"), "value")
    # Copies are collapsed before decoding, so each body is decoded once.
    return one_per_position(env)


def decoded_avro_records(spark: SparkSession, base: str, reader_id: int = BOOKING_READER_SCHEMA_ID, topic: str = "skyone_avro") -> DataFrame:
    """Every record of an Avro booking topic, one per position, with status and Booking fields."""
    writers = registry(spark, base)
    return A.decode_framed(avro_records(spark, base, topic), writers, writers[reader_id], BOOKING, doubled=topic in DOUBLED_TOPICS)


def decode_booking_avro(spark: SparkSession, base: str) -> DataFrame:
    """Booking rows of the framed Avro topic; malformed frames and bodies are set aside."""
    recs = decoded_avro_records(spark, base)
    return recs.where(F.col("avro_status") == A.DECODED).select(*BOOKING_OUTPUT)


def both_avro_topics(spark: SparkSession, base: str) -> DataFrame:
    """The decoded bookings of both Avro topics."""
    sky, sun = (decoded_avro_records(spark, base, topic=t) for t in ("skyone_avro", "sunset_avro"))
    return sky.unionByName(sun).where(F.col("avro_status") == A.DECODED)


def evolve_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Both Avro booking topics rewritten under the current booking schema, older names carried over by its aliases.

    The job fails on a record with a field that the current schema doesn't know, or without one that has no default.
    """
    writers = registry(spark, base)
    read = union_feeds(A.read_framed(avro_records(spark, base, topic), writers, topic in DOUBLED_TOPICS) for topic in ("skyone_avro", "sunset_avro"))
    decoded = read.where(F.col("avro_status") == A.DECODED)
    return decoded.select("topic", "partition", "offset", "schema_id", computed_once(A.rewrite_framed(writers, BOOKING_READER_SCHEMA_ID)).alias("value"))


def avro_frame_audit(spark: SparkSession, base: str) -> DataFrame:
    """Record counts by writer schema id and decode status."""
    recs = decoded_avro_records(spark, base)
    sid = F.when(F.col("avro_status").isin(A.NULL_VALUE, A.BAD_MAGIC), F.lit(None)).otherwise(F.col("schema_id"))
    return recs.select(sid.cast("long").alias("schema_id"), F.col("avro_status").alias("status")).groupBy("schema_id", "status").agg(
        F.count(F.lit(1)).alias("records")
    )


def avro_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Decoded Avro bookings as plain JSON text under the reader's field names."""
    recs = decode_booking_avro(spark, base)
    return recs.select("partition", "offset", J.encode_json(*BOOKING_FIELDS).alias("value"))


def consolidate_tables(spark: SparkSession, base: str) -> DataFrame:
    """Complete flight rows of both airlines (SkyOne from Avro, Sunset from JSON), no time filter.

    The rows are written to a table bucketed by departure airport and flight
    number, with key and value columns encoded apart, and read back.
    """
    flight_cols = [f for f in FLIGHT_FIELDS if f != "airline"]
    skyone = decode_booking_avro(spark, base).select("partition", "offset", *flight_cols, F.lit("SkyOne").alias("airline"))
    sunset = one_per_position(decode_bookings(read_topic_table(spark, table_path(base, "sunset_topic")))).select(
        "partition", "offset", *flight_cols, F.lit("Sunset").alias("airline")
    )
    rows = require_complete(union_feeds([skyone, sunset]), FLIGHT_FIELDS).select("airline", "partition", "offset", *flight_cols)
    location = new_run_dir(spark, "flight_keyed")
    table = "flight_keyed_" + location.rsplit("-", 1)[-1]
    write_keyed(rows, table, location)
    return spark.table(table).select("airline", "partition", "offset", *flight_cols)


def repeated_confirmation_codes(spark: SparkSession, base: str) -> DataFrame:
    """Confirmation codes on two or more records across the JSON and Avro booking topics."""
    json_rows = [
        decode_bookings(read_topic_table(spark, table_path(base, t)), fields=("confirmation_code",))
        for t in ("skyone_topic", "sunset_topic")
    ]
    avro_rows = decode_booking_avro(spark, base).select(F.lit("skyone_avro").alias("topic"), "partition", "offset", "event_time", "confirmation_code")
    codes = one_per_position(union_feeds([*json_rows, avro_rows]).where(F.col("confirmation_code").isNotNull()))
    return (
        codes.groupBy("confirmation_code")
        .agg(F.count(F.lit(1)).alias("records"), F.min("event_time").alias("first_event_time"))
        .where(F.col("records") >= 2)
    )


def encode_flyer_stats_avro(spark: SparkSession, base: str) -> DataFrame:
    """Flyer stats rows as framed Avro values under the registered stats schema."""
    schema = registry(spark, base)[FLYER_STATS_SCHEMA_ID]
    stats = flyer_stats(spark, base)
    return stats.select("email_address", "window_start", A.encode_framed(FLYER_STATS_SCHEMA_ID, schema).alias("value"))


def write_avro(df: DataFrame, path: str, schema: dict, required: list[str]) -> int:
    """Write ``df`` as Avro files under ``schema``; rows with a null required field are set aside.

    Returns how many rows were set aside, counted during the write itself.
    """
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    observed = Observation("avro_set_aside")
    tagged = df.withColumn("_complete", complete).observe(observed, F.count(F.when(~F.col("_complete"), True)).alias("set_aside"))
    (
        tagged.where("_complete")
        .drop("_complete")
        .write.format(AVRO_FILE_FORMAT)
        .option("avroSchema", A.schema_json_text(schema))
        .mode("errorifexists")
        .save(path)
    )
    return int(observed.get["set_aside"])


def json_to_avro(spark: SparkSession, base: str) -> DataFrame:
    """The JSON SkyOne topic converted to an Avro dataset under the current booking schema, read back."""
    schema = registry(spark, base)[BOOKING_READER_SCHEMA_ID]
    bookings = one_per_position(decode_bookings(read_topic_table(spark, table_path(base, "skyone_topic")))).select(*BOOKING_FIELDS)
    required = [f["name"] for f in schema["fields"] if not isinstance(f["type"], list)]
    path = new_run_dir(spark, "skyone_avro_files")
    set_aside = write_avro(bookings, path, schema, required)
    LOG.info("json_to_avro: wrote %s, set aside %d records with a null required field", path, set_aside)
    return spark.read.format(AVRO_FILE_FORMAT).load(path).select(*BOOKING_FIELDS)


JSON_TO_AVRO_SQL = f"""
SELECT {", ".join(BOOKING_FIELDS)}
FROM {S.decoded_bookings("skyone_topic")} d
WHERE {" AND ".join(f"{f} IS NOT NULL" for f in BOOKING_FIELDS if f != "booking_agency_email")}
"""
