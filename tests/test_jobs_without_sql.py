"""Jobs whose result has no exact SQL statement, run on real tables and checked for their invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadlens import jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_distinct_visitors_against_exact_counts(spark, tables):
    got = {r.country: (r.visitors, r.leads) for r in jobs.distinct_visitors_approx(spark, tables).collect()}
    rows = jobs.current_slice(spark, tables).where(F.col("country").isNotNull())
    exact = {
        r.country: (r.v, r.n)
        for r in rows.groupBy("country").agg(F.countDistinct("ip_address").alias("v"), F.count(F.lit(1)).alias("n")).collect()
    }
    assert set(got) == set(exact)
    for country, (v, n) in exact.items():
        est, leads = got[country]
        assert leads == n
        assert abs(est - v) <= (2 if v < 40 else 0.05 * v)


def test_kpi_cards_and_headlines_follow_the_figures(spark, tables):
    cards = jobs.kpi_cards(spark, tables).collect()
    assert len(cards) == 21
    kpi = jobs.kpi_summary(spark, tables).first()
    revenue_cards = [c for c in cards if c.label in ("Revenue in period", "Revenue won", "Revenue from leads")]
    assert all(c.value == kpi.revenue for c in revenue_cards)
    assert {r.report for r in jobs.headlines(spark, tables).collect()} == {
        "overview", "sales", "marketing", "advertising", "executive", "caption"
    }


def test_stream_reports_match_the_batch_figures(spark, tables):
    streamed = jobs.stream_reports(spark, tables).first()
    overview = jobs.overview_report(spark, tables).first()
    assert (streamed.revenue, streamed.contracts, streamed.leads, streamed.top_country) == (
        overview.revenue, overview.contracts, overview.leads, overview.top_country
    )
