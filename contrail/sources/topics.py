"""Broker topics as DataFrames, batch or streaming, and their typed decoding.

A topic frame has the columns of Spark's Kafka source (``key, value, topic,
partition, offset, timestamp``), whether it comes from ``format("kafka")`` or
from landed Parquet files of the same records. A record is identified by its
``(topic, partition, offset)``; a record landed twice appears as identical
rows, so decoders keep one row per position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import json_payloads as J
from contrail.functions.columns import computed_once
from contrail.schemas import AIRLINE_BY_TOPIC, BOOKING_FIELDS, ENVELOPE, FLIGHT_FIELDS


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic (Parquet files of broker records) as a bounded frame."""
    return spark.read.parquet(path)


def stream_topic_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic, one Parquet file or a folder of part files at any depth, as a stream.

    New files that land later are picked up by later micro-batches; positions
    are checkpointed by the file source.
    """
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic from the earliest offset; needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE.fieldNames())


def one_per_position(df: DataFrame, position: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Keep one row per source position; copies of a record are identical rows.

    Copies agree in every column, and decoding, filtering and projection are
    row-wise, so collapsing whole-row duplicates keeps exactly one row per
    position. Grouping on all columns needs no aggregation buffer, which
    lets Spark use a hash aggregate rather than sorting wide rows. Callers
    apply this after narrowing the frame, so the shuffle carries only the
    columns that are still needed.
    """
    missing = [c for c in position if c not in df.columns]
    if missing:
        raise ValueError(f"position columns missing: {missing}")
    return df.distinct()


def airline_of(topic: Column) -> Column:
    """SkyOne or Sunset from a booking topic name."""
    expr = None
    for name, airline in AIRLINE_BY_TOPIC.items():
        expr = (F.when(topic == name, F.lit(airline))) if expr is None else expr.when(topic == name, F.lit(airline))
    return expr


def booking_columns(doc: Column) -> list[Column]:
    """The eleven Booking fields read from a decoded JSON object."""
    cols = []
    for name in BOOKING_FIELDS:
        if name == "flight_duration":
            cols.append(J.long_field(doc, name).alias(name))
        elif name == "ticket_price":
            cols.append(J.price_field(doc, name).alias(name))
        else:
            cols.append(J.string_field(doc, name).alias(name))
    return cols


def decode_bookings(topic_df: DataFrame, fields: tuple[str, ...] = BOOKING_FIELDS, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON booking records -> position, event time and typed Booking fields.

    Lenient (default): records whose value is not a UTF-8 JSON object are
    dropped (``quarantine`` lists them) and unknown fields are ignored.
    ``strict=True`` instead fails the job on the first such record or field.
    Copies are not yet collapsed, so callers can narrow the frame before
    ``one_per_position``. ``keep`` names further columns of the records to carry along.
    """
    if strict:
        topic_df = require_strict_json(topic_df, BOOKING_FIELDS)
    wanted = [c for c, name in zip(booking_columns(F.col("_doc")), BOOKING_FIELDS) if name in fields]
    return parsed_documents(topic_df, keep).select("topic", "partition", "offset", "event_time", *keep, *wanted)


def require_strict_json(topic_df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Pass records through, failing the job on a payload that does not decode or has an unknown field."""
    status = J.payload_status(F.col("value"))
    keys = F.json_object_keys(J.payload_text(F.col("value")))
    unknown = F.array_except(keys, F.array(*[F.lit(f) for f in fields]))
    position = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    check = (
        F.when(status != J.DECODED, F.raise_error(F.concat(F.lit("undecodable record "), position, F.lit(": "), status)))
        .when(F.size(unknown) > 0, F.raise_error(F.concat(F.lit("unknown field in record "), position, F.lit(": "), F.array_join(unknown, ","))))
    )
    # The check sits in a filter so that Spark cannot prune it away.
    return topic_df.where(check.isNull())


def parsed_documents(topic_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Position, event time and the parsed JSON object (``_doc``) of each decodable record.

    Each record yields zero or one document through a generator, so the
    parse runs once per record: filters on decoded fields stop at the
    generator instead of being pushed below it and re-parsing the payload.
    """
    doc = J.parse_payload(F.col("value"))
    present = F.filter(F.array(doc), lambda d: d.isNotNull())
    return topic_df.select("topic", "partition", "offset", F.col("timestamp").alias("event_time"), *keep, F.explode(present).alias("_doc"))


def decode_flights(topic_df: DataFrame) -> DataFrame:
    """JSON flight records -> position, event time and the eight Flight fields.

    Older producers name the code field ``confirmation``; it is used when
    ``confirmation_code`` is null or absent.
    """
    doc = F.col("_doc")
    cols = []
    for name in FLIGHT_FIELDS:
        value = J.string_field(doc, name)
        if name == "confirmation_code":
            value = F.coalesce(value, J.string_field(doc, "confirmation"))
        cols.append(value.alias(name))
    return parsed_documents(topic_df).select("topic", "partition", "offset", "event_time", *cols)


def quarantine(topic_df: DataFrame) -> DataFrame:
    """Records whose value does not decode, with the reason, one per position."""
    status = computed_once(J.payload_status(F.col("value")))
    flagged = topic_df.select("topic", "partition", "offset", F.col("timestamp").alias("event_time"), status.alias("reason"))
    return one_per_position(flagged.where(F.col("reason") != J.DECODED))
