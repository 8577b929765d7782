"""Lead scoring: log loss against channel rates, no look ahead, and leads with unseen or missing values."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadlens import jobs
from leadlens.operators.scoring import lead_scoring
from leadlens.sources.tables import conformed_log
from leadlens.schema import VISIT_LOG
from tests import golden

CUTOFF = dt.datetime(2026, 7, 1)


def test_log_loss_and_no_look_ahead(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    visits = conformed_log(spark, tables, VISIT_LOG).where("ts is not null")
    scores = {r.seq: (r.converted, r.score) for r in jobs.lead_scoring(spark, tables).collect()}
    earlier, later = defaultdict(list), []
    for r in visits.select("seq", "ts", "marketing_source", "converted_to_contract").collect():
        if r.ts < CUTOFF:
            earlier[r.marketing_source].append(r.converted_to_contract)
        else:
            later.append(r)
    assert scores.keys() == {r.seq for r in later}
    overall = sum(map(sum, earlier.values())) / sum(map(len, earlier.values()))
    rate = {c: sum(v) / len(v) for c, v in earlier.items()}

    def loss(chance, converted):
        chance = min(max(chance, 0.001), 0.999)
        return -math.log(chance if converted else 1 - chance)

    base = sum(loss(rate.get(r.marketing_source, overall), r.converted_to_contract) for r in later)
    assert sum(loss(score, converted) for converted, score in scores.values()) <= 1.005 * base

    is_later = F.col("ts") >= F.lit("2026-07-01").cast("timestamp_ntz")
    changed = visits.withColumns({
        "converted_to_contract": F.when(is_later, 1 - F.col("converted_to_contract")).otherwise(F.col("converted_to_contract")),
        "revenue": F.when(is_later, 7).otherwise(F.col("revenue")),
        "satisfaction_rating": F.when(is_later, None).otherwise(F.col("satisfaction_rating")),
    })
    again = {r.seq: r.score for r in lead_scoring(changed.repartition(5)).collect()}
    assert max(abs(again[seq] - score) for seq, (_, score) in scores.items()) < 0.001


def test_learns_from_known_values_and_scores_unseen_ones(spark):
    rows = [golden.row(i, "2026-05-01T10:00:00", source="a" if i % 2 else "b", converted=int(i % 2 and i % 8 != 1)) for i in range(400)]
    rows += [golden.row(1000 + i, "2026-08-01T10:00:00", country=None, source=c) for i, c in enumerate(["a", "b", None, "unseen"])]
    scores = [r.score for r in lead_scoring(golden.log(spark, rows)).orderBy("seq").collect()]
    assert scores[0] > 0.6 and scores[1] < 0.1 and all(0 <= s <= 1 for s in scores)


def test_without_earlier_leads(spark):
    log = golden.log(spark, [golden.row(1, "2026-08-01T10:00:00"), golden.row(2, "n/a")])
    assert [(r.seq, r.converted, pytest.approx(r.score)) for r in lead_scoring(log).collect()] == [(1, False, 0.5)]
