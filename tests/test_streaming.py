"""Streaming flyer statistics equal the batch form on ordered input, resume after a restart,
and drop records that arrive after their window closed."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from contrail.schemas import ENVELOPE
from contrail.session import new_run_dir
from contrail.streaming.replay import flyer_stats_restart, late_drop_count_stream

DAY = datetime(2025, 1, 1)


def _flight(email, minutes):
    dep = datetime(2025, 3, 1, 8, 0)
    arr = dep + timedelta(minutes=minutes)
    # Made-up flight record for the test.
    return json.dumps({"email_address": email, "departure_time": dep.strftime("%Y-%m-%d %H:%M:%S"), "arrival_time": arr.strftime("%Y-%m-%d %H:%M:%S"), "airline": "SkyOne"})


def _land(spark, folder, step, rows, first_offset):
    data = [(None, _flight(e, m).encode(), "flight", 0, first_offset + i, DAY + timedelta(seconds=s)) for i, (e, s, m) in enumerate(rows)]
    spark.createDataFrame(data, ENVELOPE).coalesce(1).write.parquet(f"{folder}/step={step:05d}")


def _stream(spark, folder):
    return spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(folder)


def test_replay_of_several_partitions_and_files_loses_no_flights(spark):
    folder = new_run_dir(spark, "replay-partitions-test")
    # Made-up flights: both partitions cover the same 20 minutes, one with four times the offsets, and one flight closes the last window.
    places = [(0, i, 15 * i) for i in range(80)] + [(1, i, 60 * i + 7) for i in range(20)] + [(0, 80, 7200)]
    rows = [(None, _flight("a", 10).encode(), "flight", p, offset, DAY + timedelta(seconds=s)) for p, offset, s in places]
    spark.createDataFrame(rows, ENVELOPE).repartition(5).write.parquet(f"{folder}/flight_topic.parquet")
    drops = late_drop_count_stream(spark, folder, slices=4).agg(F.sum("input_rows"), F.sum("dropped_late")).first()
    assert tuple(drops) == (101, 0)
    totals = flyer_stats_restart(spark, folder).agg(F.max("number_of_flights"), F.max("total_flight_duration"), F.count("*")).first()
    assert tuple(totals) == (100, 1000, 20)
