"""Block-based arrival-order operators and the growth split, checked against brute force.

Tiny block sizes force many blocks, so the cross-block carry is exercised.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadlens.operators.growth import half_split
from tests import golden


def test_half_split_matches_a_plain_window(spark):
    rnd = random.Random(11)
    rows = []
    for seq in range(1, 400):
        country = rnd.choice(["A", "A", "A", "B", "C", None])
        # Many ties on the same second and day, so every refinement level matters.
        ts = f"2024-0{rnd.randint(1, 3)}-1{rnd.randint(0, 2)}T10:00:0{rnd.randint(0, 2)}"
        rows.append(golden.row(seq, ts, country=country, revenue=rnd.choice([0, 0, 100, 250])))
    log = golden.log(spark, rows)
    got = {r.country: (r.n, r.total, r.a) for r in half_split(log).collect()}
    expected = {}
    for c in {r[3] for r in rows if r[3] is not None}:
        mine = sorted((r for r in rows if r[3] == c), key=lambda r: (r[1], r[0]))
        n = len(mine)
        if n >= 4:
            expected[c] = (n, sum(r[10] for r in mine), sum(r[10] for r in mine[: n // 2]))
    assert got == expected


def test_results_do_not_depend_on_partitioning(spark):
    from leadlens.operators import breakdowns, growth

    log = golden.log(spark)
    a = sorted(map(tuple, growth.growth_rates(log).collect()))
    b = sorted(map(tuple, growth.growth_rates(log.repartition(5, F.col("seq"))).collect()))
    assert a == b
    a = sorted(map(tuple, breakdowns.revenue_by_country(log).collect()))
    b = sorted(map(tuple, breakdowns.revenue_by_country(log.repartition(3)).collect()))
    assert a == b


def test_half_split_with_many_rows_at_one_time(spark):
    # Made-up rows: most of country A shares one timestamp, so the split falls among them.
    rnd = random.Random(5)
    rows = []
    for seq in range(1, 301):
        same = seq % 5 != 0
        ts = "2024-02-10T10:00:00" if same else f"2024-02-0{rnd.randint(1, 9)}T0{rnd.randint(0, 9)}:00:00"
        rows.append(golden.row(seq, ts, country="A" if seq % 7 else "B", revenue=rnd.choice([0, 10, 100])))
    got = {r.country: (r.n, r.total, r.a) for r in half_split(golden.log(spark, rows)).collect()}
    expected = {}
    for c in ("A", "B"):
        mine = sorted((r for r in rows if r[3] == c), key=lambda r: (r[1], r[0]))
        n = len(mine)
        expected[c] = (n, sum(r[10] for r in mine), sum(r[10] for r in mine[: n // 2]))
    assert got == expected
