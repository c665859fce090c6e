"""Jobs on airline tables that last: ingestion of booking topics, the flight table built from them, and compaction.

A run's bookings are first written to an outbox, once. The booking topic and the airline's table are both filled from
there, under the run's name, so a job that stops between the two is run again and neither loses nor repeats a record.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import avro_payloads as A
from contrail.operators import booking_table as B
from contrail.operators.transforms import project_except, require_complete, union_feeds
from contrail.operators.upsert import CHANGE_SCHEMA, changes_of
from contrail.plans import sql_fragments as S
from contrail.plans import table_path
from contrail.plans.avro_jobs import BOOKING_READER_SCHEMA_ID, DOUBLED_TOPICS, avro_records, registry
from contrail.plans.lake import UPSERT_SUNSET_SQL, topic_changes
from contrail.schemas import AIRLINE_BY_TOPIC, BOOKING, BOOKING_FIELDS, FLIGHT_FIELDS
from contrail.session import new_run_dir, was_written
from contrail.sources.tables import scan_table, write_keyed
from contrail.sources.topics import decode_bookings, one_per_position, read_topic_table
from contrail.streaming.sinks import position_headers

#: Landed rows that an airline's table starts with.
FIRST_ROWS = {"Sunset": "sunset_airline"}
OUTBOX = T.StructType([T.StructField("topic", T.StringType()), T.StructField("value", T.BinaryType()), *CHANGE_SCHEMA, T.StructField("airline", T.StringType()), T.StructField("run", T.StringType())])


def with_arrival_date(records: DataFrame) -> DataFrame:
    """``records`` with the UTC date on which each arrived: that of the latest time in its partition up to its offset."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    firsts = records.groupBy("topic", "partition", day.alias("day")).agg(F.min("offset").alias("first"))
    # One short list of days for each partition.
    days = firsts.groupBy("topic", "partition").agg(F.collect_list(F.struct("day", "first")).alias("days"))
    begun = F.filter("days", lambda d: d["first"] <= F.col("offset"))
    return records.join(F.broadcast(days), ["topic", "partition"]).withColumn("arrival_date", F.array_max(F.transform(begun, lambda d: d["day"]))).drop("days")


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.schema(OUTBOX).parquet(outbox).select(OUTBOX.names)


def fill_outbox(bookings: DataFrame, outbox: str, gather: bool = True) -> None:
    """Write the bookings to publish and upsert, by ``airline`` and ``run``. Runs that the outbox holds already are left as they are.

    Each run's bookings are gathered into few files first, which isn't needed where there is only one run.
    """
    spark, fills = bookings.sparkSession, 0
    while was_written(spark, f"{outbox}/fill={fills}"):
        fills += 1
    if fills:
        bookings = bookings.join(F.broadcast(read_outbox(spark, outbox).select("airline", "run").distinct()), ["airline", "run"], "left_anti")
    if gather:
        bookings = bookings.hint("rebalance", "airline", "run")
    bookings.write.mode("overwrite").partitionBy("airline", "run").parquet(f"{outbox}/fill={fills}")


def publish_and_upsert(spark: SparkSession, base: str, tables: str) -> None:
    """Bring the topics and the airline tables under ``tables`` up to date with the outbox there, run by run in order of name.

    Tables are created if missing, Sunset's with its landed rows. A run is published under its own name, which replaces
    an earlier attempt, and is done once its table's ledger says so.
    """
    outbox = read_outbox(spark, f"{tables}/outbox")
    runs = outbox.groupBy("airline", "run").count().orderBy("run").collect()

    def catch_up(airline: str) -> None:
        table, topic = f"{tables}/{airline.lower()}_airline", f"{tables}/{airline.lower()}_topic"
        B.create_table(spark, table, spark.read.parquet(table_path(base, FIRST_ROWS[airline])) if airline in FIRST_ROWS else None)
        done = B.applied_runs(spark, table)
        for run in runs:
            if run["airline"] != airline or run["run"] in done:
                continue
            bookings = outbox.where((F.col("airline") == airline) & (F.col("run") == run["run"]))
            records = bookings.select(F.lit(None).cast("binary").alias("key"), "value", "topic", position_headers(bookings).alias("headers"))
            records.write.mode("overwrite").parquet(f"{topic}/run={run['run']}")
            B.apply_run(spark, table, run["run"], changes_of(bookings), run["count"])

    # Airlines don't wait for each other.
    with ThreadPoolExecutor() as pool:
        list(pool.map(catch_up, AIRLINE_BY_TOPIC.values()))


def build_airline_tables(spark: SparkSession, base: str, tables: str | None = None) -> dict[str, str]:
    """Publish and upsert both JSON booking topics; the tables' catalog names by airline.

    ``tables`` is the folder of the airline tables, which are new by default.
    """
    tables = tables or new_run_dir(spark, "airlines")
    # Copies are collapsed before decoding, so that only the payloads move, and once.
    landed = {airline: one_per_position(read_topic_table(spark, table_path(base, f"{name}_topic")).drop("key")) for name, airline in AIRLINE_BY_TOPIC.items()}
    read = [decode_bookings(records, keep=("value",)).withColumn("airline", F.lit(airline)) for airline, records in landed.items()]
    fill_outbox(union_feeds(read).withColumn("run", F.lit("landed")), f"{tables}/outbox", gather=False)
    publish_and_upsert(spark, base, tables)
    names = {airline: f"airlines_{tables.rsplit('-', 1)[-1]}.{airline.lower()}_airline" for airline in AIRLINE_BY_TOPIC.values()}
    for airline, name in names.items():
        B.publish_name(spark, f"{tables}/{airline.lower()}_airline", name)
    return names


def ingest_bookings(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Publish both airlines' bookings, upsert them into their tables, and read the tables back by name."""
    names = build_airline_tables(spark, base, tables)
    return union_feeds(scan_table(spark, name).select(F.lit(airline).alias("airline"), *BOOKING_FIELDS) for airline, name in names.items())


def flights_from_lake_tables(spark: SparkSession, base: str) -> DataFrame:
    """The flight table, built from the complete rows of both airline tables, which are read by name."""
    names = build_airline_tables(spark, base)
    unwanted = set(BOOKING_FIELDS) - set(FLIGHT_FIELDS)
    flights = union_feeds(require_complete(project_except(scan_table(spark, name), unwanted, {"airline": F.lit(airline)}), FLIGHT_FIELDS) for airline, name in names.items())
    table = names["SkyOne"].rsplit(".", 1)[0] + ".flight"
    write_keyed(flights, table, new_run_dir(spark, "flights_from_lake"))
    return scan_table(spark, table).select(*flights.columns)


def ingest_bookings_daily(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Publish and upsert the Avro bookings of both airlines, one run for each arrival date; what every run changed.

    ``tables`` is the folder of the airline tables. They are created if missing; by default they are new. Days that the
    tables have taken in already are left alone, so land a day's records whole before calling this.
    """
    tables = tables or new_run_dir(spark, "airlines")
    writers = registry(spark, base)
    read = union_feeds(
        A.decode_framed(with_arrival_date(avro_records(spark, base, f"{name}_avro")), writers, writers[BOOKING_READER_SCHEMA_ID], BOOKING, f"{name}_avro" in DOUBLED_TOPICS).withColumn("airline", F.lit(airline))
        for name, airline in AIRLINE_BY_TOPIC.items()
    )
    arrived = read.where(F.col("avro_status") == A.DECODED).withColumn("run", F.col("arrival_date").cast("string"))
    fill_outbox(arrived.drop("avro_status", "schema_id", "arrival_date"), f"{tables}/outbox")
    publish_and_upsert(spark, base, tables)
    runs = union_feeds(B.ledger(spark, f"{tables}/{airline.lower()}_airline").withColumn("airline", F.lit(airline)) for airline in AIRLINE_BY_TOPIC.values())
    return runs.where("run is not null").select("airline", F.col("run").cast("date").alias("arrival_date"), "published", "inserted", "updated", "table_rows")


def compact_sunset_table(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Fold the changes beside the Sunset table into it; per arrival airport what was stored before, what is left, and how many old rows gave way."""
    table = f"{tables or new_run_dir(spark, 'airlines')}/sunset_airline"
    B.create_table(spark, table, spark.read.parquet(table_path(base, "sunset_airline")))
    B.apply_run(spark, table, "sunset_topic", topic_changes(spark, base, "sunset_topic"))
    # The report is read from the parts that the table had before, which stay as they are.
    report = B.versions(spark, table)
    B.compact(spark, table)
    return report


COMPACT_SUNSET_TABLE_SQL = f"""
WITH changes AS (
  SELECT DISTINCT partition, "offset", email_address, departure_airport_code, arrival_airport_code FROM {S.decoded_bookings('sunset_topic')} d
  WHERE email_address IS NOT NULL AND departure_airport_code IS NOT NULL AND arrival_airport_code IS NOT NULL),
stored AS (
  SELECT arrival_airport_code, count(*) AS n FROM (SELECT arrival_airport_code FROM changes UNION ALL SELECT arrival_airport_code FROM sunset_airline) s GROUP BY 1),
kept AS (SELECT arrival_airport_code, count(*) AS n FROM ({UPSERT_SUNSET_SQL}) u GROUP BY 1),
replaced AS (
  SELECT arrival_airport_code, count(*) AS n FROM sunset_airline t
  WHERE EXISTS (SELECT 1 FROM changes c WHERE c.email_address = t.email_address AND c.departure_airport_code = t.departure_airport_code AND c.arrival_airport_code = t.arrival_airport_code)
  GROUP BY 1)
SELECT arrival_airport_code, s.n AS versions_before, k.n AS rows_after, coalesce(r.n, 0) AS replaced
FROM stored s JOIN kept k USING (arrival_airport_code) LEFT JOIN replaced r USING (arrival_airport_code)
"""
