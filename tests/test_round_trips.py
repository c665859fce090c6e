"""Queries without a SQL statement, checked by exact round trips and brute force."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F
from contrail.plans import avro_jobs, flights, lake
from contrail.schemas import BOOKING, BOOKING_FIELDS, FLIGHT_FIELDS


def test_encode_flight_json_round_trip(spark, small):
    encoded = {(r["partition"], r["offset"]): json.loads(r["value"]) for r in flights.encode_flight_json(spark, small).collect()}
    decoded = {(r["partition"], r["offset"]): {f: r[f] for f in FLIGHT_FIELDS} for r in flights.decode_flight_json(spark, small).collect()}
    assert encoded == decoded


def test_json_to_avro_keeps_every_complete_record(spark, small):
    decoded = flights.decode_booking_json(spark, small).where(F.col("topic") == "skyone")
    required = [f for f in BOOKING_FIELDS if f != "booking_agency_email"]
    complete = decoded.dropna(subset=required).select(*BOOKING_FIELDS)
    back = avro_jobs.json_to_avro(spark, small)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, complete.collect()))


def test_avro_to_json_matches_decoded_rows(spark, small):
    as_json = avro_jobs.avro_to_json(spark, small).select("partition", "offset", F.from_json("value", BOOKING).alias("b")).select("partition", "offset", "b.*")
    decoded = avro_jobs.decode_booking_avro(spark, small).select("partition", "offset", *BOOKING_FIELDS)
    assert Counter(map(tuple, as_json.collect())) == Counter(map(tuple, decoded.collect()))


def test_frame_audit_accounts_for_every_record(spark, small):
    audit = avro_jobs.avro_frame_audit(spark, small).collect()
    positions = spark.read.parquet(f"{small}/skyone_avro_topic.parquet").select("partition", "offset").distinct().count()
    assert sum(r["records"] for r in audit) == positions
    assert sum(r["records"] for r in audit if r["status"] == "ok") == avro_jobs.decode_booking_avro(spark, small).count()
    assert all(r["schema_id"] is None for r in audit if r["status"] in ("null_value", "bad_magic"))


def test_repeated_confirmation_codes_brute_force(spark, small):
    rows = [(r["confirmation_code"], r["event_time"]) for r in flights.decode_booking_json(spark, small).collect()]
    rows += [(r["confirmation_code"], r["event_time"]) for r in avro_jobs.decode_booking_avro(spark, small).collect()]
    counts, first = Counter(), {}
    for code, ts in rows:
        if code is None:
            continue
        counts[code] += 1
        first[code] = min(first.get(code, ts), ts)
    expected = {c: (n, first[c]) for c, n in counts.items() if n >= 2}
    got = {r["confirmation_code"]: (r["records"], r["first_event_time"]) for r in avro_jobs.repeated_confirmation_codes(spark, small).collect()}
    assert got == expected


def test_describe_airline_table_lists_booking_fields(spark, small):
    rows = [tuple(r) for r in lake.describe_airline_table(spark, small).orderBy("ordinal").collect()]
    assert rows == [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(BOOKING.fields)]
