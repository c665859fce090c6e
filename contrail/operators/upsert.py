"""Upserts of booking changes into keyed lake tables.

A change is a decoded booking with a full key. Per key the winner is, within
each source partition, the change with the greatest offset; among those, the
latest event time, then the greatest partition. Both selections are
``max_by`` aggregates, which Spark evaluates partially before the shuffle,
so a key with many changes sends one row per map task.

Two storage strategies give the same rows:

* merge on read: changes are appended to a change log (one folder per batch
  id, so a replayed batch overwrites itself) and readers resolve the latest
  row per key;
* copy on write: after logging, only the table partitions that the batch
  touches are rebuilt from the base snapshot plus the whole change log, and
  written with dynamic partition overwrite; other partitions keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import BOOKING, BOOKING_FIELDS, BOOKING_KEY

CHANGE_ORDER = ("partition", "offset", "event_time")

# Stored change rows: source position and time, then the Booking fields.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        *BOOKING.fields,
    ]
)


#: The column that tables are partitioned by. A folder name can't hold every text (an empty one reads back as
#: null), so it stands beside the arrival airport, which stays in the files as it is.
FOLDER = "arrival_folder"


def with_folder(df: DataFrame) -> DataFrame:
    """``df`` with the folder that each row belongs to, by its arrival airport."""
    code = F.col("arrival_airport_code")
    return df.withColumn(FOLDER, F.when(code == "", "(empty)").otherwise(code))


def changes_of(bookings: DataFrame, key: Sequence[str] = BOOKING_KEY) -> DataFrame:
    """Decoded bookings that carry a full key, as change rows."""
    return bookings.dropna(how="any", subset=list(key)).select(*CHANGE_ORDER, *BOOKING_FIELDS)


def latest_changes(changes: DataFrame, key: Sequence[str] = BOOKING_KEY, fields: Sequence[str] = BOOKING_FIELDS) -> DataFrame:
    """The winning change per key; output has ``fields`` only."""
    key = list(key)
    row = F.struct(*[F.col(c) for c in (*fields, "event_time", "partition")])
    per_partition = changes.groupBy(*key, "partition").agg(F.max_by(row, F.col("offset")).alias("row"))
    per_key = per_partition.groupBy(*key).agg(F.max_by(F.col("row"), F.struct(F.col("row.event_time"), F.col("row.partition"))).alias("row"))
    return per_key.select(*[F.col(f"row.{c}").alias(c) for c in fields])


def apply_changes(table: DataFrame, winners: DataFrame, key: Sequence[str] = BOOKING_KEY) -> DataFrame:
    """Table rows without a winning change, plus the winners, in the table's column order."""
    key = list(key)
    kept = table.join(winners.select(*key), key, "left_anti")
    return kept.unionByName(winners.select(*table.columns))


def log_changes(changes: DataFrame, log_path: str, batch_id: int) -> None:
    """Store one batch of changes; writing the same batch id again replaces it."""
    (
        with_folder(changes)
        .hint("rebalance", FOLDER)
        .write.mode("overwrite")
        .partitionBy(FOLDER)
        .parquet(f"{log_path.rstrip('/')}/batch_id={batch_id}")
    )


def read_change_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every stored change, all batches."""
    schema = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField(FOLDER, T.StringType())])
    return spark.read.schema(schema).option("basePath", log_path).parquet(log_path).drop("batch_id")


def read_booking_table(spark: SparkSession, path: str) -> DataFrame:
    """A Booking table written by this module, also when it holds no rows yet."""
    return spark.read.schema(BOOKING).parquet(path).select(*BOOKING_FIELDS)


def merged_view(spark: SparkSession, base: DataFrame, log_path: str, key: Sequence[str] = BOOKING_KEY) -> DataFrame:
    """Merge on read: the base table with the latest stored change per key applied."""
    return apply_changes(base, latest_changes(read_change_log(spark, log_path), key, base.columns), key)


def rewrite_touched_partitions(
    spark: SparkSession,
    base: DataFrame,
    log_path: str,
    target_path: str,
    batch: DataFrame,
    key: Sequence[str] = BOOKING_KEY,
) -> None:
    """Copy on write: rebuild the partitions ``batch`` touches and overwrite only those.

    The rebuild reads the base snapshot and the change log, never the target,
    so a failed or repeated rewrite converges to the same files.
    """
    touched = with_folder(batch).select(FOLDER).distinct()
    log = read_change_log(spark, log_path).join(touched, FOLDER, "left_semi")
    base_part = with_folder(base).join(touched, FOLDER, "left_semi").select(*base.columns)
    rebuilt = apply_changes(base_part, latest_changes(log, key, base.columns), key)
    (
        with_folder(rebuilt)
        .hint("rebalance", FOLDER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FOLDER)
        .parquet(target_path)
    )


def write_partitioned(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table clustered by its partition column.

    The rebalance hint clusters rows by partition value and lets adaptive
    execution split a busy value across several writers.
    """
    with_folder(df).hint("rebalance", FOLDER).write.mode(mode).partitionBy(FOLDER).parquet(path)
