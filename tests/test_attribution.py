"""Channel attribution: worked cases, and the laws of its three credits against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from leadlens.operators.attribution import channel_attribution

SCHEMA = "seq bigint, ts timestamp_ntz, ip_address string, marketing_source string, converted_to_contract int, revenue bigint"
START = dt.datetime(2026, 1, 10, 12)
WINDOW = dt.timedelta(days=3)


def attributed(spark, rows):
    spend = spark.createDataFrame([("a", 100), ("b", 0)], "marketing_source string, spend bigint")
    result = channel_attribution(spark.createDataFrame(rows, SCHEMA), spend, WINDOW).collect()
    return {r.marketing_source: tuple(r)[1:] for r in result}


def test_worked_case(spark):
    # Made-up visits of one address: one just outside the look-back, one at its very start, one at the contract's time.
    rows = [
        (1, START - WINDOW - dt.timedelta(microseconds=1), "10.0.0.1", "c", 0, 0),
        (3, START - WINDOW, "10.0.0.1", "b", 0, 0),
        (2, START - WINDOW, "10.0.0.1", "a", 0, 0),
        (5, START, "10.0.0.1", "b", 1, 900),
        (6, START, "10.0.0.1", "a", 0, 0),
        (7, START, "10.0.0.2", "b", 0, 0),
        (8, START, None, "a", 1, 50),
        (9, None, "10.0.0.1", "a", 1, 50),
    ]
    got = attributed(spark, rows)
    assert got == {"a": (900, 0, pytest.approx(450.0), pytest.approx(350.0)), "b": (0, 900, pytest.approx(450.0), 0.0), "c": (0, 0, 0.0, None)}


def test_equals_a_comparison_of_all_pairs(spark):
    pick = random.Random(6)
    hours = [dt.timedelta(hours=pick.choice([0, 1, 5, 24, 30, 71, 72, 73])) for _ in range(400)]
    rows, now = [], defaultdict(lambda: START)
    for seq, step in enumerate(hours):
        visitor = pick.choice(["busy", "busy", "x", "y", "z"])
        now[visitor] += step
        rows.append((seq, now[visitor], visitor, pick.choice("abcd"), int(pick.random() < 0.3), pick.randrange(1000)))
    pick.shuffle(rows)
    want = defaultdict(lambda: [0, 0, 0.0])
    for _, ts, visitor, channel, converted, revenue in rows:
        if converted:
            touches = sorted((r[1], r[0], r[3]) for r in rows if r[2] == visitor and ts - WINDOW <= r[1] <= ts)
            want[touches[0][2]][0] += revenue
            want[channel][1] += revenue
            for t in touches:
                want[t[2]][2] += revenue / len(touches)
    got = attributed(spark, rows)
    assert {k: list(v[:3]) for k, v in got.items()} == {k: pytest.approx(v) for k, v in want.items()}
    total = sum(r[5] for r in rows if r[4])
    assert [sum(v[k] for v in got.values()) for k in range(3)] == [total, total, pytest.approx(total)]
