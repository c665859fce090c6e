"""The combined flight table, kept up to date while rows are appended to the airlines' catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import avro_payloads as A
from contrail.operators.transforms import FLIGHT_COLUMNS, project_except, require_complete, union_feeds
from contrail.plans import table_path
from contrail.plans.avro_jobs import BOOKING_READER_SCHEMA_ID, DOUBLED_TOPICS
from contrail.schemas import BOOKING, BOOKING_FIELDS, ENVELOPE
from contrail.session import new_run_dir
from contrail.sources.tables import buckets_for, ensure_database, quoted, register_table, scan_table
from contrail.sources.topics import airline_of, decode_bookings
from contrail.streaming.dedupe import each_once
from contrail.streaming.jobs import start_query

#: Rows of a flight: its source record, then the flight itself.
ROWS = ["airline", "partition", "offset", *FLIGHT_COLUMNS]


def ensure_flight_table(spark: SparkSession, name: str, buckets: int, location: str) -> None:
    """Create the flight table if it is missing, distributed by departure airport and flight number."""
    types = {"partition": "int", "offset": "bigint", "batch_id": "bigint"}
    columns = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in (*ROWS, "batch_id"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns}) USING parquet PARTITIONED BY (batch_id) "
        f"CLUSTERED BY (departure_airport_code, flight_number) SORTED BY (departure_airport_code, flight_number) INTO {buckets} BUCKETS LOCATION '{location}'"
    )


def follow_airline_tables(avro_table: DataFrame, json_table: DataFrame, registry_path: str, flight_table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the complete flights of both airlines' streams to ``flight_table``, each source record once, whenever it comes.

    A micro-batch fills a partition of its own, which a repeat after a stop replaces.
    """
    records = union_feeds(df.select(*ENVELOPE.names).withColumnRenamed("timestamp", "event_time") for df in (avro_table, json_table))

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        writers = A.load_registry(spark.read.parquet(registry_path))
        framed = F.col("topic").endswith("_avro")
        avro = [A.decode_framed(batch.where(F.col("topic") == t), writers, writers[BOOKING_READER_SCHEMA_ID], BOOKING, t in DOUBLED_TOPICS) for t in ("skyone_avro", "sunset_avro")]
        json = decode_bookings(batch.where(~framed).withColumnRenamed("event_time", "timestamp"))
        bookings = union_feeds(df.select("topic", "partition", "offset", *BOOKING_FIELDS) for df in (*(a.where(F.col("avro_status") == A.DECODED) for a in avro), json))
        flights = require_complete(project_except(bookings, set(BOOKING_FIELDS) - set(FLIGHT_COLUMNS)), FLIGHT_COLUMNS)
        airline = airline_of(F.regexp_replace("topic", "_avro$", ""))
        view = f"flights_{abs(hash(checkpoint))}_{batch_id}"
        flights.select(airline.alias("airline"), *ROWS[1:]).createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE TABLE {quoted(flight_table)} PARTITION (batch_id = {batch_id}) SELECT * FROM {view}")
        spark.catalog.dropTempView(view)

    return start_query(records, checkpoint, "follow_airline_tables", each_once(add, f"{checkpoint}_positions"), trigger)


def consolidate_tables_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The combined flight table after both airlines' catalog tables have been read as streams.

    ``run`` is the folder of an earlier call to go on from; by default the table is new.
    """
    run = run or new_run_dir(spark, "flights_followed")
    database = "flights_" + run.rsplit("-", 1)[-1]
    ensure_database(spark, database, f"{run}/db")
    for table in ("skyone_avro_topic", "sunset_topic"):
        register_table(spark, f"{database}.{table}", table_path(base, table))
    streams = [scan_table(spark, f"{database}.{table}", streaming=True) for table in ("skyone_avro_topic", "sunset_topic")]
    size = union_feeds(scan_table(spark, f"{database}.{table}") for table in ("skyone_avro_topic", "sunset_topic"))
    ensure_flight_table(spark, f"{database}.flight", buckets_for(size), f"{run}/flight")
    follow_airline_tables(*streams, table_path(base, "schema_registry"), f"{database}.flight", f"{run}/following").awaitTermination()
    return scan_table(spark, f"{database}.flight").select("airline", "partition", "offset", *FLIGHT_COLUMNS)
