"""Records are kept once and as they are: in folders of files, with odd airport codes, and however late a copy comes."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.functions.times import format_iso_millis, parse_time
from contrail.schemas import BOOKING
from contrail.session import new_run_dir
from tests.conftest import envelope_rows

CODES = ["", None, "ord", "ORD"]


def booking(code, number: int = 0) -> str:
    # Made-up booking for the test.
    times = {"departure_time": "2026-09-01 10:00:00", "arrival_time": "2026-09-01 12:00:00"}
    return json.dumps({"email_address": f"a{number}@mail.example", "departure_airport_code": "LAX", "arrival_airport_code": code, **times})


@pytest.fixture
def landed(spark):
    """A landed folder whose topics are folders of several part files."""
    base = new_run_dir(spark, "landed")
    for topic in ("skyone", "sunset", "flight"):
        records = envelope_rows(spark, topic, [booking(code, i) for i, code in enumerate(CODES * 2)])
        records.union(records.limit(3)).repartition(3).write.parquet(f"{base}/{topic}_topic.parquet")
    spark.createDataFrame([("t@mail.example", None, "LAX", None, "", None, None, None, None, None, None)], BOOKING).write.parquet(f"{base}/sunset_airline.parquet")
    return base


def codes(df) -> Counter:
    return Counter(r["arrival_airport_code"] for r in df.collect())


def test_times_are_formatted_alike_in_any_session_zone(spark):
    # On this day New York skips the hour from 02:00.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(format_iso_millis(parse_time(F.lit("2026-03-08 02:30:00"))).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["t"] == "2026-03-08T02:30:00.000"
