"""Overlapping flights and past versions of bookings, on made-up rows with known results."""

from __future__ import annotations

import json
import re
from datetime import datetime

from contrail.operators import overlaps
from contrail.operators.overlaps import count_overlaps
from contrail.plans import lake
from contrail.schemas import BOOKING
from contrail.session import new_run_dir
from tests.conftest import envelope_rows


def test_overlaps_across_days_and_at_equal_times(spark):
    times = {
        "long": ("2026-09-01 08:00:00", "2026-09-03 08:00:00"),
        "inside": ("2026-09-02 08:00:00", "2026-09-02 09:00:00"),
        "next": ("2026-09-02 09:00:00", "2026-09-02 10:00:00"),
        "twin": ("2026-09-02 09:00:00", "2026-09-02 10:00:00"),
        "after": ("2026-09-03 08:00:00", "2026-09-03 09:00:00"),
    }
    rows = [("a@mail.example", number, *t) for number, t in times.items()] + [("b@mail.example", "other", *times["long"])]
    flights = spark.createDataFrame(rows, "email_address string, flight_number string, departure_time string, arrival_time string")
    counted = {r["flight_number"]: r["overlaps"] for r in count_overlaps(flights).collect()}
    assert counted == {"long": 3, "inside": 1, "next": 2, "twin": 2, "after": 0, "other": 0}


def test_more_flights_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "TASK_BYTES", 10_000)

    def tasks(flights: int) -> int:
        rows = spark.range(flights).selectExpr("string(id) AS email_address", "'2026-09-01 08:00:00' AS departure_time", "'2026-09-01 09:00:00' AS arrival_time")
        return int(re.search(r"RepartitionByExpression \[.*\], (\d+)", count_overlaps(rows)._jdf.queryExecution().optimizedPlan().toString())[1])

    assert tasks(100_000) >= 9 * tasks(10_000) > 9


def test_history_skips_repeats_and_places_late_records(spark):
    base = new_run_dir(spark, "landed")
    key = {"email_address": "a@mail.example", "departure_airport_code": "LAX", "arrival_airport_code": "ORD"}
    payloads = [json.dumps(key | {"aircraft": aircraft}) for aircraft in ("new", "new", "late", None)]
    times = [datetime(2026, 3, 2, hour) for hour in (5, 6, 3, 7)]
    records = envelope_rows(spark, "sunset", payloads, times=times)
    records.union(records).write.parquet(f"{base}/sunset_topic.parquet")
    envelope_rows(spark, "skyone", payloads[:1], times=times[:1]).write.parquet(f"{base}/skyone_topic.parquet")
    spark.createDataFrame([("a@mail.example", None, "LAX", None, "ORD", None, None, None, None, "old", None)], BOOKING).write.parquet(f"{base}/sunset_airline.parquet")
    rows = lake.booking_history(spark, base).collect()
    hour = lambda time: time and time.hour
    found = sorted((r["airline"], r["version"], r["aircraft"], hour(r["valid_from"]), hour(r["valid_to"])) for r in rows)
    assert found == [("SkyOne", 1, "new", 5, None), ("Sunset", 1, "old", None, 3), ("Sunset", 2, "late", 3, 5), ("Sunset", 3, "new", 5, 7), ("Sunset", 4, None, 7, None)]
