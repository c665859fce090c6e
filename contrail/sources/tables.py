"""Lake tables in the session catalog: create, register, describe and scan.

Tables are Parquet datasource tables partitioned by one column. A cluster
that configures an Iceberg catalog can pass ``using="iceberg"``; the rest of
the library only reads and writes through table names and paths.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.functions import json_payloads as J


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{where}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: Iterable[str] = (),
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
    using: str = "parquet",
) -> None:
    """Create a partitioned table if it is missing, with table properties.

    Properties carry file sizing and write-mode settings, e.g. a target file
    size, for formats that honour them.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = list(partition_by)
    clauses = [f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns}) USING {using}"]
    if parts:
        clauses.append("PARTITIONED BY (" + ", ".join(f"`{p}`" for p in parts) + ")")
    if location:
        clauses.append(f"LOCATION '{location}'")
    if properties:
        clauses.append("TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")")
    spark.sql(" ".join(clauses))


def register_table(spark: SparkSession, name: str, path: str, using: str = "parquet") -> None:
    """Expose existing files at ``path`` as a catalog table, if not yet registered."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} USING {using} OPTIONS (path '{path}')")


def scan_table(spark: SparkSession, name: str, streaming: bool = False) -> DataFrame:
    """A catalog table by name, as a batch or a streaming frame."""
    if not streaming:
        return spark.table(name)
    reader = spark.readStream
    if not any(column.isPartition for column in spark.catalog.listColumns(name)):
        # Without this Spark looks for partitions below the table's path, which fails where that is a single file.
        reader = reader.option("recursiveFileLookup", "true")
    return reader.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column: 1-based ordinal, name and Spark simple-string type."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def insert_by_position(spark: SparkSession, table: str, view: str, columns: Iterable[str]) -> None:
    """``INSERT INTO table (columns) SELECT * FROM view``: the view's i-th column fills ``columns[i]``.

    Naming the target columns keeps the positional insert right even where
    the table stores its partition column last.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {quoted(table)} ({cols}) SELECT * FROM {quoted(view)}")


#: Bytes of a table that one bucket holds, by Spark's estimate.
BUCKET_BYTES = 128 * 1024 * 1024
#: Buckets of a table at most. Rows that don't come from files have no known size and get as many.
MOST_BUCKETS = 100_000


def buckets_for(rows: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """How many buckets a table of ``rows`` is cut into, so that they keep their size as the data grows."""
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(1, min(MOST_BUCKETS, -(-size // bucket_bytes)))


def write_keyed(rows: DataFrame, table: str, location: str, key_cols: tuple[str, ...] = ("departure_airport_code", "flight_number")) -> None:
    """Save rows as a table bucketed by ``key_cols``, with JSON key and value encodings beside them.

    Rows of one key land in one bucket, as a keyed topic places them in one
    partition, and later joins or aggregations on the key read the buckets
    without a shuffle. ``key_json`` and ``value_json`` are the two encodings.
    """
    value_cols = [c for c in rows.columns if c not in key_cols]
    encoded = rows.withColumn("key_json", J.encode_json(*key_cols)).withColumn("value_json", J.encode_json(*value_cols))
    encoded.write.bucketBy(buckets_for(rows), *key_cols).sortBy(*key_cols).option("path", location).mode("errorifexists").saveAsTable(table)
