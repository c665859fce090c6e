"""Booking tables that outlive the jobs that fill them.

A table is a folder. Rows and changes lie in parts, each written once, and a ledger says after every run which parts
make up the table. A run counts once its ledger entry is there: until then readers see the table as it was, and a run
that stopped midway is simply done again. A run that the ledger holds changes nothing.

New changes are kept apart and readers pick the latest for each key. Whenever four parts of a size have come together
they are merged into one, so however many runs there were, a read touches only a few parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.upsert import CHANGE_SCHEMA, FOLDER, with_folder
from contrail.schemas import BOOKING_FIELDS, BOOKING_KEY
from contrail.session import was_written
from contrail.sources.tables import ensure_database, quoted

#: Parts of one size that are merged into a part of the next.
MERGED_PARTS = 4
#: The size of the part that holds a table's first rows, and all rows once it is compacted.
BASE_SIZE = 99

ENTRY = "number long, run string, parts array<string>, published long, inserted long, updated long, table_rows long"
PART_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, T.StructField(FOLDER, T.StringType())])


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for every run: what it did, and the parts that made up the table after it."""
    return spark.read.schema(ENTRY).json(f"{root}/ledger")


def _last(spark: SparkSession, root: str) -> dict:
    return ledger(spark, root).agg(F.max_by(F.struct("*"), "number")).first()[0].asDict()


def applied_runs(spark: SparkSession, root: str) -> set[str]:
    return {row["run"] for row in ledger(spark, root).select("run").collect()}


def _note(spark: SparkSession, root: str, entry: dict) -> None:
    # One small file, moved into place at once: the switch from one state of the table to the next.
    row = spark.createDataFrame([tuple(entry[name] for name in T._parse_datatype_string(ENTRY).names)], ENTRY)
    row.coalesce(1).write.mode("overwrite").json(f"{root}/ledger/entry={entry['number']:08d}")


def _write_part(rows: DataFrame, root: str, part: str) -> None:
    rows, path = with_folder(rows).select(PART_SCHEMA.names), f"{root}/parts/{part}"
    if part.startswith("0-"):
        # One run's changes are few; merged parts let a filter on the airport skip files.
        rows.write.mode("overwrite").parquet(path)
    else:
        rows.hint("rebalance", FOLDER).write.mode("overwrite").partitionBy(FOLDER).parquet(path)


def _parts(spark: SparkSession, root: str, parts: Sequence[str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], PART_SCHEMA)
    return reduce(DataFrame.unionByName, [spark.read.schema(PART_SCHEMA).parquet(f"{root}/parts/{part}") for part in parts])


def create_table(spark: SparkSession, root: str, rows: DataFrame | None = None) -> None:
    """Start a table with ``rows``, one for each key, unless it exists."""
    if was_written(spark, f"{root}/ledger/entry={0:08d}"):
        return
    parts, count = [], 0
    if rows is not None:
        # First rows come before every change.
        first = rows.select(F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"), F.lit(None).cast("timestamp").alias("event_time"), *BOOKING_FIELDS)
        parts = [f"{BASE_SIZE}-first"]
        _write_part(first, root, parts[0])
        count = _parts(spark, root, parts).count()
    _note(spark, root, {"number": 0, "run": None, "parts": parts, "published": 0, "inserted": 0, "updated": 0, "table_rows": count})


def last_of_partitions(changes: DataFrame, key: Sequence[str] = BOOKING_KEY) -> DataFrame:
    """Of each key's changes from one source partition, the one with the greatest offset."""
    last = changes.groupBy(*key, "partition").agg(F.max_by(F.struct(*PART_SCHEMA.names), "offset").alias("row"))
    return last.select("row.*")


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as of its last run: for each key the latest change, or its first row."""
    latest = last_of_partitions(_parts(spark, root, _last(spark, root)["parts"]))
    picked = latest.groupBy(*BOOKING_KEY).agg(F.max_by(F.struct(*BOOKING_FIELDS), F.struct("event_time", "partition")).alias("row"))
    return picked.select("row.*")


def publish_name(spark: SparkSession, root: str, name: str) -> None:
    """Let queries read the table as ``name``, a view on its present parts."""
    ensure_database(spark, name.split(".")[0])
    parts = " UNION ALL ".join(f"SELECT {', '.join(CHANGE_SCHEMA.names)} FROM parquet.`{root}/parts/{part}`" for part in _last(spark, root)["parts"])
    keys, fields = ", ".join(BOOKING_KEY), ", ".join(BOOKING_FIELDS)
    latest = f"SELECT max_by(struct(*), offset) AS r FROM ({parts}) GROUP BY {keys}, partition"
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS SELECT r.* FROM (SELECT max_by(struct({fields}), struct(event_time, partition)) AS r FROM (SELECT r.* FROM ({latest})) GROUP BY {keys})")


def _effect(old: DataFrame, changes: DataFrame) -> tuple[int, int]:
    """How many keys ``changes`` add, and how many now take their row from another record."""
    place = F.struct("event_time", "partition", "offset")
    touched = changes.select(*BOOKING_KEY).distinct()
    rows = old.join(touched, list(BOOKING_KEY), "left_semi").withColumn("old", F.lit(True)).unionByName(changes.withColumn("old", F.lit(False)))
    last = rows.groupBy(*BOOKING_KEY, "partition").agg(F.max_by(place, "offset").alias("now"), F.max_by(place, F.when(F.col("old"), F.col("offset"))).alias("was"))
    keys = last.groupBy(*BOOKING_KEY).agg(F.max("now").alias("now"), F.max("was").alias("was"))
    return keys.agg(F.count(F.when(F.col("was").isNull(), 1)), F.count(F.when(F.col("was") != F.col("now"), 1))).first()


def _merged(spark: SparkSession, root: str, parts: list[str], number: int) -> list[str]:
    """``parts`` after merging four of a size for as long as there are as many."""
    size = lambda part: int(part.split("-")[0])
    while True:
        full = [s for s in set(map(size, parts)) if s != BASE_SIZE and sum(size(p) == s for p in parts) >= MERGED_PARTS]
        if not full:
            return parts
        together = [p for p in parts if size(p) == min(full)]
        part = f"{min(full) + 1}-{number:08d}"
        _write_part(last_of_partitions(_parts(spark, root, together)), root, part)
        parts = [p for p in parts if p not in together] + [part]


def apply_run(spark: SparkSession, root: str, run: str, changes: DataFrame, published: int = 0) -> None:
    """Upsert the ``changes`` of a run, whose name is noted with what it did; a run that was applied before is skipped."""
    if run in applied_runs(spark, root):
        return
    last = _last(spark, root)
    number = last["number"] + 1
    part = f"0-{number:08d}"
    _write_part(changes.select(CHANGE_SCHEMA.names).distinct(), root, part)
    inserted, updated = _effect(_parts(spark, root, last["parts"]), _parts(spark, root, [part]))
    parts = _merged(spark, root, [*last["parts"], part], number)
    _note(spark, root, {"number": number, "run": run, "parts": parts, "published": published, "inserted": inserted, "updated": updated, "table_rows": last["table_rows"] + inserted})


def versions(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival airport: the rows and changes that are stored, the table's rows, and the first rows that a change has replaced."""
    is_first = F.col("partition") == -1
    keys = _parts(spark, root, _last(spark, root)["parts"]).groupBy(*BOOKING_KEY).agg(F.count("*").alias("stored"), F.count(F.when(is_first, 1)).alias("first"))
    replaced = F.when((F.col("first") > 0) & (F.col("stored") > F.col("first")), F.col("first"))
    return keys.groupBy("arrival_airport_code").agg(
        F.sum("stored").alias("versions_before"), F.count("*").alias("rows_after"), F.coalesce(F.sum(replaced), F.lit(0)).alias("replaced")
    )


def compact(spark: SparkSession, root: str) -> None:
    """Fold all changes into one part. A compacted table is left as it is.

    Where a key has changes from several source partitions, the last of each is kept, as a later change of one partition can bring another's back.
    """
    last = _last(spark, root)
    if len(last["parts"]) <= 1:
        return
    number = last["number"] + 1
    part = f"{BASE_SIZE}-{number:08d}"
    latest = last_of_partitions(_parts(spark, root, last["parts"]))
    # First rows that a change has replaced can't come back.
    replaced = latest.where("partition >= 0").select(*BOOKING_KEY).distinct()
    kept = latest.where("partition < 0").join(replaced, list(BOOKING_KEY), "left_anti")
    _write_part(kept.unionByName(latest.where("partition >= 0")), root, part)
    _note(spark, root, last | {"number": number, "run": None, "parts": [part], "published": 0, "inserted": 0, "updated": 0})
