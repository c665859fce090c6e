"""Time parsing, minutes and JSON payload decoding on literal values."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from contrail.functions import json_payloads as J
from contrail.functions.times import format_iso_millis, minutes_between, parse_time
from contrail.sources.topics import decode_bookings, decode_flights, quarantine
from tests.conftest import envelope_rows


def test_parse_time_accepts_only_exact_real_times(spark):
    cases = {
        "2025-01-01 12:01:00": datetime(2025, 1, 1, 12, 1),
        "2025-02-30 10:00:00": None,
        "2025-06-01 24:00:00": None,
        "2025-6-1 1:0:0": None,
        "2025-06-01T10:00:00": None,
        "junk": None,
        "": None,
        " 2025-01-01 12:01:00": None,
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_time(F.col("t")).alias("p")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_minutes_between_truncates_toward_zero_and_can_wrap(spark):
    base = "2025-01-01 10:00:00"
    cases = [("2025-01-01 10:01:30", 1, 1), ("2025-01-01 09:58:30", -1, 1438), ("2025-01-02 11:00:00", 1500, 60), ("2025-01-01 09:00:00", -60, 1380)]
    df = spark.createDataFrame([(base, a) for a, _, _ in cases], "d string, a string")
    dep, arr = parse_time(F.col("d")), parse_time(F.col("a"))
    rows = df.select("a", minutes_between(dep, arr).alias("m"), minutes_between(dep, arr, wrap_day=True).alias("w")).collect()
    got = {r["a"]: (r["m"], r["w"]) for r in rows}
    for a, m, w in cases:
        assert got[a] == (m, w), a


def test_iso_millis(spark):
    df = spark.createDataFrame([("2025-01-01 10:01:30",), ("bad",)], "t string")
    got = {r["t"]: r["iso"] for r in df.select("t", format_iso_millis(parse_time(F.col("t"))).alias("iso")).collect()}
    assert got == {"2025-01-01 10:01:30": "2025-01-01T10:01:30.000", "bad": None}


def test_decode_rules(spark):
    # Made-up booking payloads covering each decoding rule.
    payloads = [
        json.dumps({"email_address": "a@x", "ticket_price": 750, "flight_duration": 90, "loyalty_tier": "gold"}),
        json.dumps({"email_address": 12, "ticket_price": "750.25", "flight_duration": "90"}),
        json.dumps({"email_address": None, "ticket_price": 123456789012, "flight_duration": 1.5}),
        "null",
        "{bad",
        "",
        None,
        b"\xff\xfe{}",
        '  {"Email_Address": "A@X"}',
    ]
    env = envelope_rows(spark, "skyone", payloads)
    rows = {r["offset"]: r for r in decode_bookings(env).collect()}
    assert set(rows) == {0, 1, 2, 8}
    assert rows[0]["email_address"] == "a@x" and str(rows[0]["ticket_price"]) == "750.00" and rows[0]["flight_duration"] == 90
    assert rows[1]["email_address"] is None and str(rows[1]["ticket_price"]) == "750.25" and rows[1]["flight_duration"] is None
    assert rows[2]["ticket_price"] is None and rows[2]["flight_duration"] is None
    assert rows[8]["email_address"] is None
    reasons = {r["offset"]: r["reason"] for r in quarantine(env).collect()}
    assert reasons == {3: J.NOT_OBJECT, 4: J.NOT_JSON, 5: J.NOT_JSON, 6: J.NULL_VALUE, 7: J.NOT_JSON}


def test_flight_confirmation_alias(spark):
    # Made-up flight payloads: the older producer names the code field "confirmation".
    payloads = [
        json.dumps({"email_address": "a@x", "confirmation": "OLD1", "airline": "SkyOne"}),
        json.dumps({"email_address": "b@x", "confirmation_code": "NEW1", "confirmation": "OLD2"}),
    ]
    rows = {r["offset"]: r["confirmation_code"] for r in decode_flights(envelope_rows(spark, "flight", payloads)).collect()}
    assert rows == {0: "OLD1", 1: "NEW1"}


def test_encode_json_writes_nulls(spark):
    df = spark.createDataFrame([("a@x", None)], "email_address string, airline string")
    text = df.select(J.encode_json("email_address", "airline")).first()[0]
    assert json.loads(text) == {"email_address": "a@x", "airline": None}


def test_strict_decoding_fails_on_bad_records(spark):
    import pytest

    # Made-up payloads: one clean booking, then an unknown field, then a broken value.
    clean = envelope_rows(spark, "skyone", [json.dumps({"email_address": "a@x"})])
    assert decode_bookings(clean, strict=True).count() == 1
    for bad in (json.dumps({"email_address": "a@x", "notes": "n"}), "{bad"):
        with pytest.raises(Exception, match="unknown field|undecodable"):
            decode_bookings(envelope_rows(spark, "skyone", [bad]), strict=True).collect()


def test_format_time_passes_text_through(spark):
    from contrail.functions.times import format_time

    df = spark.createDataFrame([("2025-01-01 10:00:00", datetime(2025, 1, 1, 10, 0))], "s string, t timestamp_ntz")
    row = df.select(format_time(df, "s").alias("s"), format_time(df, "t").alias("t"), format_time(df, "t", iso_millis=True).alias("i")).first()
    assert tuple(row) == ("2025-01-01 10:00:00", "2025-01-01 10:00:00", "2025-01-01T10:00:00.000")


def test_text_behind_a_json_value_is_no_json(spark):
    # Deliberately corrupted payloads, made up for the test.
    good = ['{"a":1}', ' {"a":[1,{"b":"]} x"}]}\n']
    bad = ['{"a":1} trailing', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] x', '{"a":1}} x', '{"a":1}],"b":[1', "12 x", '{"a":1} ,']
    df = spark.createDataFrame([(t,) for t in good + bad + ["12", "[1]", "null"]], "t string").select("t", J.payload_status(F.col("t").cast("binary")).alias("status"))
    got = {r["t"]: r["status"] for r in df.collect()}
    assert [t for t in good if got[t] != J.DECODED] == []
    assert [t for t in bad if got[t] != J.NOT_JSON] == []
    assert {got[t] for t in ("12", "[1]", "null")} == {J.NOT_OBJECT}
