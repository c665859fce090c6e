"""Sketch-based and sampled reports against exact answers computed by brute force."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from contrail.plans import reports
from contrail.plans import sql_fragments as S

BOTH = f"""(SELECT *, 'SkyOne' AS airline FROM {S.decoded_bookings('skyone_topic')}
 UNION ALL SELECT *, 'Sunset' AS airline FROM {S.decoded_bookings('sunset_topic')})"""


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("skyone_topic", "sunset_topic"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


def test_distinct_flyers_within_five_percent(spark, sf, duck):
    exact = {
        (a, d, r): n
        for a, d, r, n in duck.sql(
            f"SELECT airline, departure_airport_code, arrival_airport_code, count(DISTINCT email_address) FROM {BOTH} b "
            "WHERE email_address IS NOT NULL AND departure_airport_code IS NOT NULL AND arrival_airport_code IS NOT NULL GROUP BY 1, 2, 3"
        ).fetchall()
    }
    got = {(r[0], r[1], r[2]): r[3] for r in reports.approx_distinct_flyers_per_route(spark, sf).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_price_quantiles_rank_error(spark, sf, duck):
    prices = {}
    for airline, price in duck.sql(f"SELECT airline, ticket_price FROM {BOTH} b WHERE ticket_price IS NOT NULL").fetchall():
        prices.setdefault(airline, []).append(float(price))
    got = {r["airline"]: r for r in reports.approx_price_quantiles(spark, sf).collect()}
    assert set(got) == set(prices)
    for airline, values in prices.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[airline][col]
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (airline, col)


def test_heavy_hitters(spark, sf, duck):
    counts = dict(duck.sql(f"SELECT email_address, count(*) FROM {BOTH} b WHERE email_address IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r[0]: r[1] for r in reports.heavy_hitter_flyers(spark, sf).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[e] >= 0.005 * total and abs(got[e] - counts[e]) <= 0.001 * total for e in got)


def test_sample_is_repeatable_real_and_sized(spark, sf, duck):
    first = reports.sample_bookings(spark, sf)
    again = reports.sample_bookings(spark, sf)
    rows = Counter((r["topic"], r["partition"], r["offset"], bytes(r["value"]) if r["value"] is not None else None) for r in first.collect())
    assert rows == Counter((r["topic"], r["partition"], r["offset"], bytes(r["value"]) if r["value"] is not None else None) for r in again.collect())
    n = duck.sql("SELECT count(*) FROM (SELECT DISTINCT topic, partition, \"offset\" FROM (SELECT * FROM skyone_topic UNION ALL SELECT * FROM sunset_topic))").fetchall()[0][0]
    k = sum(rows.values())
    assert abs(k - 0.01 * n) <= 5 * (n * 0.01 * 0.99) ** 0.5
    assert max(rows.values()) == 1
    other_seed = reports.sample_bookings(spark, sf, seed=7).select("offset").collect()
    assert {r[0] for r in other_seed} != {key[2] for key in rows}
    assert first.where(F.col("value").isNull()).count() <= k
