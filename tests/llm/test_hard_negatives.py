"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from leadlens.llm import hard_negatives as module

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, across int"


def made_up_vectors(n: int, seed: int = 3) -> list[tuple]:
    """Vectors with ties, copies, unusable rows and columns named as the operator's own."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        v = [pick.choice([-0.5, 0.0, 0.25, 0.3, 0.9]) + pick.random() / 50 for _ in range(pick.choice([6, 6, 6, 4]))]
        rows.append((i, rows[-1][1] if rows and pick.random() < 0.2 else v, pick.choice([0, 0, 1, 2]), "x", 1))
    odd = [None, [], [0.1, None], [math.nan, 0.1], [math.inf], [0.0] * 6, [1e30, 0.5], [-1e30]]
    rows += [(n + k, v, k % 2, None, None) for k, v in enumerate(odd)]
    return rows + [(n + 20, [0.3] * 6, None, "x", 1), (None, [0.3] * 6, 1, "x", 1), rows[7]]


def plain_search(rows: list[tuple], every: int) -> list[tuple]:
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(v is not None and math.isfinite(v) for v in r[1])]
    whole = [(i, [math.floor(256 * v) for v in vector], label) for i, vector, label, *_ in usable]
    limit = 2**63 - 1
    out = []
    for anchor, a, label in {r[0]: r for r in whole if r[0] % every == 0}.values():
        score = lambda r: max(-limit, min(limit, sum(x * y for x, y in zip(a, r[1]))))
        ranked = sorted(((-score(r), r[0], r[2]) for r in whole if r[0] != anchor))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            out += [(anchor, positive, k, r[1], -p, -r[0]) for k, r in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 23, 400])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, block):
    # Small blocks: every anchor meets rows of several tiles.
    monkeypatch.setattr(module, "BLOCK_VALUES", block)
    rows = made_up_vectors(300)
    df = spark.createDataFrame(rows, SCHEMA)
    rows = [tuple(r) for r in df.collect()]  # with components as the table stores them
    got = sorted(tuple(r) for r in module.hard_negatives(df, "vec_id % 5 = 0").collect())
    assert got == plain_search(rows, 5) and len(got) > 100


def test_tables_without_rows_or_anchors(spark):
    df = spark.createDataFrame([(1, [0.5], 0, "x", 1)], SCHEMA)
    assert module.hard_negatives(df, "vec_id % 5 = 0").count() == 0
    assert module.hard_negatives(df.where("false"), "vec_id % 5 = 0").count() == 0
