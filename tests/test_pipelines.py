"""The consolidation, statistics and upsert scenarios on small literal inputs."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from contrail.operators.transforms import flight_minutes
from contrail.operators.upsert import apply_changes, changes_of, latest_changes, log_changes, merged_view, read_booking_table, rewrite_touched_partitions, write_partitioned
from contrail.plans.flights import consolidate
from contrail.schemas import BOOKING, BOOKING_FIELDS
from contrail.session import new_run_dir
from contrail.sources.topics import decode_bookings, one_per_position
from tests.conftest import envelope_rows

AS_OF = "2025-01-01 12:00:00"


def _booking(arrival, **extra):
    row = {"email_address": "a@x", "departure_time": "2025-01-01 08:00:00", "departure_airport_code": "ATL", "arrival_time": arrival, "arrival_airport_code": "BOS"}
    row.update(extra)
    return json.dumps(row)


def test_consolidation_keeps_strictly_future_valid_arrivals(spark):
    arrivals = ["2025-01-01 12:01:00", "2025-01-01 12:01:00", "2025-01-01 12:00:00", "2025-01-01 11:59:59", None, "junk",
                "2025-06-01T10:00:00", "2025-02-30 10:00:00", "2025-06-01 24:00:00", "2025-6-1 1:0:0"]
    payloads = [_booking(a) for a in arrivals]
    feeds = {"SkyOne": envelope_rows(spark, "skyone", payloads), "Sunset": envelope_rows(spark, "sunset", payloads)}
    rows = consolidate(feeds, AS_OF).collect()
    assert len(rows) == 4
    assert sorted(r["airline"] for r in rows) == ["SkyOne", "SkyOne", "Sunset", "Sunset"]


def test_consolidation_plan_is_native(spark):
    feeds = {"SkyOne": envelope_rows(spark, "skyone", [_booking("2025-01-01 12:01:00")])}
    plan = consolidate(feeds, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def _minutes_frame(spark, rows):
    return spark.createDataFrame(rows, "email_address string, event_time timestamp, total_flight_duration long, number_of_flights long")


def test_tolerant_minutes_zero_unreadable_times(spark):
    df = spark.createDataFrame(
        [("a", "2025-01-01 10:00:00", "2025-01-01 11:30:00"), ("a", "junk", "2025-01-01 11:30:00"), (None, "2025-01-01 10:00:00", "2025-01-01 11:00:00"), ("b", None, "2025-01-01 11:00:00")],
        "email_address string, departure_time string, arrival_time string",
    )
    got = sorted(tuple(r) for r in flight_minutes(df).collect())
    assert got == [("a", 0, 0), ("a", 90, 1)]


def test_strict_minutes_fail_on_bad_time(spark):
    df = spark.createDataFrame([("a", "junk", "2025-01-01 11:30:00")], "email_address string, departure_time string, arrival_time string")
    try:
        flight_minutes(df, on_error="fail").collect()
    except Exception as e:
        assert "junk" in str(e)
    else:
        raise AssertionError("strict mode accepted an unusable time")


def _change(spark, rows):
    return spark.createDataFrame(
        [(0, seq, datetime(2025, 1, 1, 0, 0, seq), email, None, dep, None, arr, None, None, None, Decimal(price), None, None) for seq, email, dep, arr, price in rows],
        "partition int, offset long, event_time timestamp, email_address string, departure_time string, departure_airport_code string, arrival_time string, "
        "arrival_airport_code string, flight_duration long, flight_number string, confirmation_code string, ticket_price decimal(10,2), aircraft string, booking_agency_email string",
    )


def test_upsert_strategies_agree_and_replay_changes_nothing(spark):
    batch0 = _change(spark, [(1, "a", "ATL", "BOS", 500), (2, "a", "ATL", "BOS", 600), (3, "a", "BOS", "ATL", 700), (4, "b", "ATL", "BOS", 800)])
    batch1 = _change(spark, [(5, "a", "ATL", "BOS", 550)])
    run = new_run_dir(spark, "upsert-test")
    base_dir, cow_dir, log_dir = f"{run}/base", f"{run}/cow", f"{run}/log"
    write_partitioned(spark.createDataFrame([], BOOKING), base_dir)
    write_partitioned(spark.createDataFrame([], BOOKING), cow_dir)
    for batch_id, batch in ((0, batch0), (1, batch1), (1, batch1)):
        log_changes(changes_of(batch), log_dir, batch_id)
        rewrite_touched_partitions(spark, read_booking_table(spark, base_dir), log_dir, cow_dir, changes_of(batch))
    expected = {("a", "ATL", "BOS", 550.0), ("a", "BOS", "ATL", 700.0), ("b", "ATL", "BOS", 800.0)}
    key = lambda r: (r["email_address"], r["departure_airport_code"], r["arrival_airport_code"], float(r["ticket_price"]))
    assert {key(r) for r in read_booking_table(spark, cow_dir).collect()} == expected
    assert {key(r) for r in merged_view(spark, read_booking_table(spark, base_dir), log_dir).collect()} == expected
    in_memory = apply_changes(spark.createDataFrame([], BOOKING), latest_changes(changes_of(batch0.unionByName(batch1))))
    assert {key(r) for r in in_memory.collect()} == expected


def test_copies_collapse_but_retries_count(spark):
    payload = _booking("2025-01-01 12:01:00")
    env = envelope_rows(spark, "skyone", [payload, payload])
    copies = env.unionByName(env)
    assert one_per_position(decode_bookings(copies)).count() == 2
    assert set(BOOKING_FIELDS) <= set(decode_bookings(copies).columns)
    assert decode_bookings(copies).where(F.col("offset") == 0).count() == 2


def test_conform_orders_and_types_booking_fields(spark):
    from contrail.operators.transforms import conform_bookings

    df = spark.createDataFrame([("x", "750.00", "90", "a@x")], "extra string, ticket_price string, flight_duration string, email_address string")
    out = conform_bookings(df)
    assert out.columns == ["extra", *BOOKING_FIELDS]
    row = out.first()
    assert row["ticket_price"] == Decimal("750.00") and row["flight_duration"] == 90 and row["aircraft"] is None


def test_strict_minutes_fail_even_when_only_counted(spark):
    df = spark.createDataFrame([("a", "junk", "2025-01-01 11:30:00")], "email_address string, departure_time string, arrival_time string")
    try:
        flight_minutes(df, on_error="fail").count()
    except Exception as e:
        assert "junk" in str(e)
    else:
        raise AssertionError("a count skipped the strict time check")
