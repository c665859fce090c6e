"""Chains of connecting flights, against literal cases and a plain search."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from contrail.operators.chains import longest_chain_per_flyer

START = datetime(2026, 9, 1)


def longest(spark, flights) -> dict:
    """``flights``: flyer, from, to, departure and landing in hours."""
    rows = [(e, a, b, START + timedelta(hours=d), START + timedelta(hours=l)) for e, a, b, d, l in flights]
    df = spark.createDataFrame(rows, "email_address string, departure_airport_code string, arrival_airport_code string, dep timestamp_ntz, arr timestamp_ntz")
    return {r["email_address"]: r["longest_chain"] for r in longest_chain_per_flyer(df.repartition(3)).collect()}


def test_literal_chains(spark):
    flights = [("a", "X", "Y", 0, 2), ("a", "Y", "Z", 2, 4), ("a", "Z", "X", 28, 30), ("a", "X", "Y", 55, 56)]
    flights += [("b", "X", "Y", 0, 2), ("b", "Y", "Z", 1, 4), ("b", "W", "Z", 3, 5)]
    # One flight lands before it departs; the next still connects after it.
    flights += [("c", "X", "Y", 10, 8), ("c", "Y", "Z", 12, 14)]
    assert longest(spark, flights) == {"a": 3, "b": 1, "c": 2}


def test_a_chain_of_many_flights(spark):
    assert longest(spark, [("a", f"A{i % 2}", f"A{(i + 1) % 2}", i, i + 1) for i in range(150)]) == {"a": 150}


def test_random_flights_equal_a_plain_search(spark):
    draw = random.Random(4)
    flights = []
    for _ in range(600):
        departs = draw.randrange(200)
        flights.append((draw.choice("pqr"), draw.choice("XYZ"), draw.choice("XYZ"), departs, departs + draw.randint(1, 21)))
    best: dict = {}
    lengths: list = []
    for e, a, b, d, l in sorted(flights, key=lambda f: f[3]):
        length = 1 + max([n for n, (e2, _, b2, _, l2) in lengths if e2 == e and b2 == a and l2 <= d <= l2 + 24], default=0)
        lengths.append((length, (e, a, b, d, l)))
        best[e] = max(best.get(e, 0), length)
    assert longest(spark, flights) == best
