"""Lake-table jobs: upserting booking topics, catalog tables and SQL inserts.

Each job writes under a fresh folder of the session's shared scratch root,
so reruns never collide, and returns the table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.upsert import (
    CHANGE_SCHEMA,
    FOLDER,
    changes_of,
    log_changes,
    merged_view,
    read_booking_table,
    rewrite_touched_partitions,
    with_folder,
    write_partitioned,
)
from contrail.plans import sql_fragments as S
from contrail.plans import table_path
from contrail.plans.flights import AS_OF, CONSOLIDATE_FLIGHTS_SQL, booking_feeds, consolidate
from contrail.schemas import BOOKING_FIELDS, BOOKING_KEY, FLIGHT, FLIGHT_FIELDS
from contrail.session import new_run_dir
from contrail.sources.tables import describe_table, ensure_database, ensure_table, insert_by_position, register_table
from contrail.sources.topics import decode_bookings, one_per_position, read_topic_table


def _run_database(run_dir: str) -> str:
    return "airlines_" + run_dir.rsplit("-", 1)[-1]


def topic_changes(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """Keyed booking changes of one topic.

    Copies of a record share their position and content, so the winner rule
    (greatest offset per partition) picks the same row whether or not copies
    are collapsed first; no separate shuffle is spent on collapsing them.
    """
    return changes_of(decode_bookings(read_topic_table(spark, table_path(base, topic))))


def in_folders(schema: T.StructType) -> T.StructType:
    """A table's schema with the column that it is partitioned by."""
    return T.StructType([*schema.fields, T.StructField(FOLDER, T.StringType())])


def booking_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each flyer's booking per route, and from when to when it was in force.

    A change that repeats the one before it makes no version, which also passes over records landed twice.
    """
    changes = [topic_changes(spark, base, topic).withColumn("airline", F.lit(airline)) for airline, topic in (("SkyOne", "skyone_topic"), ("Sunset", "sunset_topic"))]
    landed = read_booking_table(spark, table_path(base, "sunset_airline")).withColumn("airline", F.lit("Sunset"))
    # Rows of the table have no position, and nulls come first.
    changes = changes[0].unionByName(changes[1]).unionByName(landed, allowMissingColumns=True)
    in_time = Window.partitionBy("airline", *BOOKING_KEY).orderBy("event_time", "partition", "offset")
    booking = F.struct(*BOOKING_FIELDS)
    versions = changes.withColumn("repeats", booking.eqNullSafe(F.lag(booking).over(in_time))).where("not repeats")
    return versions.select(
        "airline",
        *BOOKING_FIELDS,
        F.row_number().over(in_time).cast("long").alias("version"),
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(in_time).alias("valid_to"),
    )


def upsert_sunset_merge_on_read(spark: SparkSession, base: str, batch_id: int = 0) -> DataFrame:
    """Log sunset changes beside the untouched table files; read the latest row per key."""
    run = new_run_dir(spark, "sunset_merge_on_read")
    log_dir = f"{run}/sunset_airline_changes"
    log_changes(topic_changes(spark, base, "sunset_topic"), log_dir, batch_id)
    return merged_view(spark, read_booking_table(spark, table_path(base, "sunset_airline")), log_dir).select(*BOOKING_FIELDS)


def upsert_sunset_copy_on_write(spark: SparkSession, base: str, batch_id: int = 0) -> DataFrame:
    """Log sunset changes, then rewrite only the arrival-airport partitions they touch."""
    run = new_run_dir(spark, "sunset_copy_on_write")
    table_dir, log_dir = f"{run}/sunset_airline", f"{run}/sunset_airline_changes"
    landed = read_booking_table(spark, table_path(base, "sunset_airline"))
    write_partitioned(landed, table_dir)
    batch = topic_changes(spark, base, "sunset_topic")
    log_changes(batch, log_dir, batch_id)
    logged = spark.read.schema(CHANGE_SCHEMA).parquet(f"{log_dir}/batch_id={batch_id}")
    rewrite_touched_partitions(spark, landed, log_dir, table_dir, logged)
    return read_booking_table(spark, table_dir)


def describe_airline_table(spark: SparkSession, base: str) -> DataFrame:
    """Columns and types of the landed sunset table, as the catalog exposes them."""
    run = new_run_dir(spark, "catalog")
    database = _run_database(run)
    ensure_database(spark, database, f"{run}/db")
    name = f"{database}.sunset_airline"
    register_table(spark, name, table_path(base, "sunset_airline"))
    return describe_table(spark, name)


def flights_view_insert(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Consolidated flights exposed as a SQL view and inserted by position into the flight table."""
    run = new_run_dir(spark, "flight_table")
    database = _run_database(run)
    ensure_database(spark, database, f"{run}/db")
    table = f"{database}.flight_airline"
    ensure_table(spark, table, in_folders(FLIGHT), [FOLDER], f"{run}/flight_airline")
    view = f"consolidated_flights_{database}"
    with_folder(one_per_position(consolidate(booking_feeds(spark, base), as_of)).select(*FLIGHT_FIELDS)).createOrReplaceTempView(view)
    insert_by_position(spark, table, view, [*FLIGHT_FIELDS, FOLDER])
    return spark.table(table).select(*FLIGHT_FIELDS)


def _winners_sql(topic: str) -> str:
    return f"""(SELECT * FROM (
   SELECT *, row_number() OVER (PARTITION BY email_address, departure_airport_code, arrival_airport_code
                                ORDER BY event_time DESC, partition DESC) AS pick
   FROM (SELECT *, row_number() OVER (PARTITION BY email_address, departure_airport_code, arrival_airport_code, partition
                                      ORDER BY "offset" DESC) AS last_in_partition
         FROM {S.decoded_bookings(topic)} d
         WHERE email_address IS NOT NULL AND departure_airport_code IS NOT NULL AND arrival_airport_code IS NOT NULL) p
   WHERE last_in_partition = 1) q
 WHERE pick = 1)"""


_FIELDS_SQL = ", ".join(BOOKING_FIELDS)

UPSERT_SUNSET_SQL = f"""
SELECT {_FIELDS_SQL} FROM sunset_airline t
WHERE NOT EXISTS (SELECT 1 FROM {_winners_sql('sunset_topic')} w
                  WHERE w.email_address = t.email_address AND w.departure_airport_code = t.departure_airport_code
                    AND w.arrival_airport_code = t.arrival_airport_code)
UNION ALL
SELECT {_FIELDS_SQL} FROM {_winners_sql('sunset_topic')} w
"""

# Both storage strategies resolve to the same rows.
UPSERT_SUNSET_MERGE_ON_READ_SQL = UPSERT_SUNSET_SQL
UPSERT_SUNSET_COPY_ON_WRITE_SQL = UPSERT_SUNSET_SQL

INGEST_BOOKINGS_SQL = f"""
SELECT 'SkyOne' AS airline, {_FIELDS_SQL} FROM {_winners_sql('skyone_topic')} s
UNION ALL
SELECT 'Sunset' AS airline, {_FIELDS_SQL} FROM ({UPSERT_SUNSET_SQL}) u
"""

FLIGHTS_FROM_LAKE_TABLES_SQL = f"""
SELECT {", ".join(FLIGHT_FIELDS)} FROM ({INGEST_BOOKINGS_SQL}) b
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FLIGHT_FIELDS)}
"""

BOOKING_HISTORY_SQL = f"""
WITH changes AS (
  SELECT 'SkyOne' AS airline, {_FIELDS_SQL}, event_time, partition, "offset" FROM {S.decoded_bookings('skyone_topic')} s
  UNION ALL
  SELECT 'Sunset', {_FIELDS_SQL}, event_time, partition, "offset" FROM {S.decoded_bookings('sunset_topic')} s
  UNION ALL
  SELECT 'Sunset', {_FIELDS_SQL}, NULL, NULL, NULL FROM sunset_airline),
placed AS (
  SELECT *, row_number() OVER w AS place, {", ".join(f"lag({c}) OVER w AS last_{c}" for c in BOOKING_FIELDS)}
  FROM changes
  WHERE email_address IS NOT NULL AND departure_airport_code IS NOT NULL AND arrival_airport_code IS NOT NULL
  WINDOW w AS (PARTITION BY airline, email_address, departure_airport_code, arrival_airport_code
               ORDER BY event_time NULLS FIRST, partition NULLS FIRST, "offset" NULLS FIRST))
SELECT airline, {_FIELDS_SQL}, row_number() OVER w AS version, event_time AS valid_from, lead(event_time) OVER w AS valid_to
FROM placed
WHERE place = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM last_{c}" for c in BOOKING_FIELDS)}
WINDOW w AS (PARTITION BY airline, email_address, departure_airport_code, arrival_airport_code ORDER BY place)
"""

FLIGHTS_VIEW_INSERT_SQL = f"""
SELECT email_address, departure_time, departure_airport_code, arrival_time, arrival_airport_code,
       flight_number, confirmation_code, airline
FROM ({CONSOLIDATE_FLIGHTS_SQL}) c
"""


DESCRIBE_AIRLINE_TABLE_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS ordinal, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE sunset_airline) d
"""
