"""Airline tables that last: runs in any grouping, stops midway, repeats and compaction, against a plain upsert."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from contrail.operators import booking_table as B
from contrail.operators.upsert import CHANGE_SCHEMA
from contrail.plans import airline_tables, lake
from contrail.schemas import BOOKING
from contrail.session import new_run_dir

START = datetime(2026, 3, 2)


def booking(flyer: str, code: str) -> tuple:
    # A made-up booking; only its flyer and code vary.
    return (flyer, "2026-09-01 10:00:00", "ATL", "2026-09-01 12:00:00", "BOS", 120, "SUN1", code, None, None, None)


def test_runs_give_the_latest_change_and_reads_stay_small(spark):
    draw, root = random.Random(5), new_run_dir(spark, "table-test")
    B.create_table(spark, root, spark.createDataFrame([booking("a", "first"), booking("z", "first")], BOOKING))
    seen, places, known = {}, [0, 0], {"a": (), "z": ()}
    for run in range(6):
        batch, before = [], dict(known)
        for _ in range(6):
            partition = draw.randrange(2)
            places[partition] += 1
            flyer, time = draw.choice("abcdefgh"), START + timedelta(minutes=draw.randrange(500))
            batch.append((partition, places[partition], time, *booking(flyer, f"{partition}/{places[partition]}")))
            seen[flyer, partition] = (time, partition, places[partition])
        B.apply_run(spark, root, f"day {run}", spark.createDataFrame(batch, CHANGE_SCHEMA), len(batch))
        for (flyer, _), change in seen.items():
            known[flyer] = max(change, *(c for (f, _), c in seen.items() if f == flyer), ())
        entry = B.ledger(spark, root).orderBy(F.desc("number")).first()
        assert entry["inserted"] == len(known) - len(before) and entry["table_rows"] == len(known)
        assert entry["updated"] == sum(known[f] != c for f, c in before.items())
        assert len(entry["parts"]) <= 1 + 2 * (B.MERGED_PARTS - 1)
    want = {f: f"{c[1]}/{c[2]}" if c else "first" for f, c in known.items()}
    read = lambda: {r["email_address"]: r["confirmation_code"] for r in B.read_table(spark, root).collect()}
    assert read() == want
    B.apply_run(spark, root, "day 3", spark.createDataFrame([(0, 999, START, *booking("a", "again"))], CHANGE_SCHEMA))
    assert read() == want
    B.compact(spark, root)
    assert read() == want and len(B.ledger(spark, root).orderBy(F.desc("number")).first()["parts"]) == 1
    B.publish_name(spark, root, "lasting.sunset_airline")
    assert {r["email_address"]: r["confirmation_code"] for r in spark.table("lasting.sunset_airline").collect()} == want
    # A late change of partition 0 brings back the last one of partition 1, which compaction has kept.
    flyer = next(f for f in known if (f, 0) in seen and (f, 1) in seen and known[f][1] == 0)
    B.apply_run(spark, root, "late", spark.createDataFrame([(0, 1000, START - timedelta(days=1), *booking(flyer, "old"))], CHANGE_SCHEMA))
    assert read()[flyer] == f"1/{seen[flyer, 1][2]}"


def test_a_stop_between_topic_and_table_loses_and_doubles_nothing(spark, small, monkeypatch):
    tables = new_run_dir(spark, "stopped")
    applied = B.apply_run
    calls = []

    def stops_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        applied(*args)

    monkeypatch.setattr(B, "apply_run", stops_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        airline_tables.ingest_bookings_daily(spark, small, tables)
    resumed = sorted(map(tuple, airline_tables.ingest_bookings_daily(spark, small, tables).collect()))
    monkeypatch.undo()
    assert resumed == sorted(map(tuple, airline_tables.ingest_bookings_daily(spark, small, tables).collect()))
    records = spark.read.parquet(f"{tables}/skyone_topic").unionByName(spark.read.parquet(f"{tables}/sunset_topic"))
    assert records.count() == records.select("headers").distinct().count() == spark.read.parquet(f"{tables}/outbox").count() == sum(r[2] for r in resumed)


def test_daily_runs_equal_one_upsert(spark, small):
    from contrail.operators.upsert import apply_changes, changes_of, latest_changes

    tables = new_run_dir(spark, "daily")
    runs = airline_tables.ingest_bookings_daily(spark, small, tables).collect()
    changes = changes_of(airline_tables.read_outbox(spark, f"{tables}/outbox").where("airline = 'Sunset'"))
    want = apply_changes(lake.read_booking_table(spark, f"{small}/sunset_airline.parquet"), latest_changes(changes)).select(BOOKING.names)
    got = B.read_table(spark, f"{tables}/sunset_airline")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert max((r["arrival_date"], r["table_rows"]) for r in runs if r["airline"] == "Sunset")[1] == want.count()


def test_days_that_are_landed_later_are_added(spark, small):
    tables, first = new_run_dir(spark, "growing"), new_run_dir(spark, "first-days")
    whole = sorted(map(tuple, airline_tables.ingest_bookings_daily(spark, small).collect()))
    for name in ("schema_registry", "sunset_airline"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{first}/{name}.parquet")
    for name in ("skyone_avro_topic", "sunset_avro_topic"):
        records = airline_tables.with_arrival_date(spark.read.parquet(f"{small}/{name}.parquet").withColumnRenamed("timestamp", "event_time"))
        records.where("arrival_date < '2026-03-05'").drop("arrival_date").withColumnRenamed("event_time", "timestamp").write.parquet(f"{first}/{name}.parquet")
    early = sorted(map(tuple, airline_tables.ingest_bookings_daily(spark, first, tables).collect()))
    assert early == [r for r in whole if r[1] < date(2026, 3, 5)] and 0 < len(early) < len(whole)
    assert sorted(map(tuple, airline_tables.ingest_bookings_daily(spark, small, tables).collect())) == whole


def test_arrival_dates(spark):
    days = [date(2026, 3, 2), date(2026, 3, 1), date(2026, 3, 4), date(2026, 3, 3), date(2026, 3, 5)]
    rows = [("t", p, i, datetime.combine(d, datetime.min.time()) + timedelta(hours=23)) for p in (0, 1) for i, d in enumerate(days[p:])]
    got = airline_tables.with_arrival_date(spark.createDataFrame(rows, "topic string, partition int, offset long, event_time timestamp")).collect()
    assert {(r["partition"], r["offset"]): r["arrival_date"] for r in got} == {(p, i): max(days[p : p + i + 1]) for p in (0, 1) for i in range(len(days) - p)}


def test_landed_bookings_move_once_and_undecoded(spark, small, monkeypatch):
    filled = []
    fill = airline_tables.fill_outbox
    monkeypatch.setattr(airline_tables, "fill_outbox", lambda bookings, *args, **options: (filled.append((bookings, options)), fill(bookings, *args, **options)))
    airline_tables.ingest_bookings(spark, small)
    ((bookings, options),) = filled
    moves = [line for line in bookings._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert len(moves) == 2 and not any("ticket_price" in line for line in moves)
    assert options == {"gather": False}
