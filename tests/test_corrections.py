"""Corrected prices against a plain sum, and one flyer's erasure from every table."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from contrail.plans import avro_jobs, corrections
from contrail.session import scratch_root
from tests.conftest import envelope_rows


def test_restated_revenue(spark, small):
    want: dict = {}
    for r in avro_jobs.both_avro_topics(spark, small).collect():
        price = r["ticket_price"]
        right = price * 100 if price is not None and Decimal("5") <= price < Decimal("15") else price
        row = want.setdefault(r["topic"], [0, 0, Decimal(0), Decimal(0)])
        row[0] += 1
        row[1] += price != right
        row[2] += price or 0
        row[3] += right or 0
    got = corrections.restate_avro_prices(spark, small).groupBy("airline").agg(*[F.sum(c) for c in ("bookings", "corrected", "stated_revenue", "revenue")]).collect()
    assert {r[0]: list(r[1:]) for r in got} == {"SkyOne": want["skyone_avro"], "Sunset": want["sunset_avro"]}
    assert all(row[1] for row in want.values())


def test_agency_addresses_become_null_and_all_else_stays(spark):
    # Made-up payloads, with quotes and an escaped field name inside texts.
    text = '{"booking_agency_email" : "  A@x\\u002eexample ", "notes": "say \\"booking_agency_email\\": \\"a@x.example\\"", "extra": [1, 2]}'
    records = envelope_rows(spark, "skyone", [text, '{"email_address": "A@X.example"}', '{"email_address": "b@x.example"}', "", None])
    got = {r["offset"]: r for r in corrections._judged_json(records, "a@x.example").collect()}
    assert [got[i]["outcome"] for i in range(5)] == ["redacted", "erased", "kept", "unreadable", "kept"]
    assert json.loads(got[0]["value"]) == json.loads(text) | {"booking_agency_email": None}


def test_erased_flyer_is_gone_from_every_table(spark, small):
    bookings = avro_jobs.both_avro_topics(spark, small)
    flyer = bookings.where("booking_agency_email is not null").groupBy("booking_agency_email").count().orderBy(F.desc("count")).first()[0]
    named = Counter()
    for r in bookings.collect():
        same = lambda text: (text or "").strip(" ").lower() == flyer.lower()
        named[r["topic"]] += same(r["email_address"]) or same(r["booking_agency_email"])
    report = {r["dataset"]: r for r in corrections.erase_flyer(spark, small, flyer).collect()}
    assert len(report) == 6 and sum(r["redacted"] for r in report.values()) > 0
    for topic in ("skyone_avro", "sunset_avro"):
        assert report[f"{topic}_topic"]["erased"] + report[f"{topic}_topic"]["redacted"] == named[topic]
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_root(spark)}/without_flyer-*")
    cleaned = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)[0].getPath().toString()
    spark.read.parquet(f"{small}/schema_registry.parquet").write.parquet(f"{cleaned}/again/schema_registry.parquet")
    for name in report:
        spark.read.parquet(f"{cleaned}/{name}").write.parquet(f"{cleaned}/again/{name}.parquet")
    again = corrections.erase_flyer(spark, f"{cleaned}/again", flyer).collect()
    assert all((r["erased"], r["redacted"], r["unreadable"]) == (0, 0, 0) for r in again)
    assert {r["dataset"]: r["kept"] for r in again} == {name: r["kept"] + r["redacted"] for name, r in report.items()}
