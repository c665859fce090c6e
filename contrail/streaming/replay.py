"""Replaying a landed topic through the streaming stats job as it first arrived: slice by slice, with a restart after each."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.plans import table_path
from contrail.session import ensure_rocksdb_state, new_run_dir
from contrail.sources.topics import stream_topic_table
from contrail.streaming.jobs import flyer_stats_sink_stream, late_drop_counts, read_batches


def arrival_slices(spark: SparkSession, sf_dir: str, table: str, slices: int) -> list[DataFrame]:
    """The records of a topic table cut into ``slices`` parts of about equal size, in the order in which they arrived.

    A record arrives after those before it in its partition, so a partition goes on to the next slice with its first
    record later than the slice's end. No partition runs ahead of the others, however their offsets grow.
    """
    records = spark.read.parquet(table_path(sf_dir, table))
    time = F.unix_micros("timestamp")
    shares = [i / slices for i in range(1, slices)]
    ends = (shares and records.agg(F.percentile_approx(time, shares, 10_000)).first()[0]) or []
    later = F.array(*[F.min(F.when(time > end, F.col("offset"))) for end in ends]).cast("array<bigint>")
    cuts = records.groupBy("topic", "partition").agg(later.alias("_cuts"))
    sliced = records.join(F.broadcast(cuts), ["topic", "partition"]).withColumn("_slice", F.size(F.filter("_cuts", lambda cut: cut <= F.col("offset"))))
    return [sliced.where(F.col("_slice") == i).select(*records.columns) for i in range(slices)]


def replayed(spark: SparkSession, sf_dir: str, run: str, slices: int) -> Iterator[StreamingQuery]:
    """Land the flight topic slice by slice; after each, the finished query that took all its files in one micro-batch.

    Files of one slice cover the same times, so in batches of their own the later ones would come too late.
    """
    ensure_rocksdb_state(spark)
    for i, part in enumerate(arrival_slices(spark, sf_dir, "flight_topic", slices)):
        part.write.mode("errorifexists").parquet(f"{run}/source/step={i:05d}")
        query = flyer_stats_sink_stream(stream_topic_table(spark, f"{run}/source"), f"{run}/stats", f"{run}/stats_topic", f"{run}/checkpoint")
        query.awaitTermination()
        yield query


def flyer_stats_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming stats over the first half of the flight topic, stop, land the rest, restart.

    Returns every stats row written across both runs; the second run resumes
    from the checkpoint's positions and per-flyer totals.
    """
    run = new_run_dir(spark, "flyer_stats_restart")
    for _ in replayed(spark, sf_dir, run, 2):
        pass
    return read_batches(spark, f"{run}/stats").select("email_address", "window_start", "window_end", "total_flight_duration", "number_of_flights")


def late_drop_count_stream(spark: SparkSession, sf_dir: str, slices: int = 8) -> DataFrame:
    """Micro-batches of the streaming stats job with how many records each dropped as too late."""
    run = new_run_dir(spark, "late_drop_count")
    counts = [row for query in replayed(spark, sf_dir, run, slices) for row in late_drop_counts(query)]
    return spark.createDataFrame(counts, "batch_id bigint, input_rows bigint, dropped_late bigint")
