"""Boundary cases: empty slices and periods, gates, alerts, ties, unknown keys and loose input."""

from __future__ import annotations

import datetime as dt

import pytest

from leadlens.operators.conform import received_log
from leadlens.operators.growth import half_split
from leadlens.functions.expressions import iso_text
from leadlens.functions.expressions import money_compact, parse_event_time, round1_exact, round1_scaled
from leadlens.operators import breakdowns, channels, forecast, growth, kpis, quality
from leadlens.operators.slices import current_slice, filter_options, resolve_service_label
from leadlens.params import SliceParams
from leadlens.plans import reports
from tests import golden
from tests.golden import GOLDEN_RANGE, row

D = dt.date


@pytest.fixture(scope="module")
def log(spark):
    return golden.log(spark).cache()


def test_empty_slice(spark, log):
    empty = SliceParams(D(2030, 1, 1), D(2030, 12, 31))
    rows = current_slice(log, empty)
    k = kpis.kpi_summary(rows).first()
    assert tuple(k) == (0, 0, 0, 0.0, 0.0, 0.0, 0, 0)
    assert tuple(kpis.top_market(rows).first()) == ("--", 0)
    assert kpis.net_roi(rows, golden.spend(spark)).first().net_roi == -100
    assert [r.roi for r in channels.roi_by_channel(rows, golden.spend(spark)).collect()] == [-100] * 5
    assert [(r.cpl, r.leads) for r in channels.cost_per_lead(rows, golden.spend(spark)).collect()] == [(0, 0)] * 5
    assert breakdowns.revenue_by_country(rows).count() == 0
    assert forecast.forecast_with_history(rows).count() == 0
    fired = {r.rule for r in reports.alerts(log, empty, golden.spend(spark)).collect()}
    assert fired == {"low_conversion"}


def test_start_after_end_selects_nothing(spark, log):
    backwards = SliceParams(D(2024, 3, 31), D(2024, 2, 1))
    assert current_slice(log, backwards).count() == 0
    p = kpis.period_comparison(log, backwards).first()
    assert (p.revenue, p.prev_rows, p.revenue_change_pct, p.revenue_direction) == (0, 0, 0.0, "up")


def test_empty_previous_period_reads_up_zero(log):
    p = kpis.period_comparison(log, SliceParams(D(2024, 1, 15), D(2024, 4, 1))).first()
    assert p.prev_rows == 0
    assert p.prev_revenue == p.revenue
    assert (p.revenue_change_pct, p.revenue_direction) == (0.0, "up")


def test_revenue_alert_fires_for_one_country(spark, log):
    botswana = SliceParams(GOLDEN_RANGE.start, GOLDEN_RANGE.end, country="Botswana")
    alerts = {r.rule: r for r in reports.alerts(log, botswana, golden.spend(spark)).collect()}
    assert alerts["revenue_drop"].value == 6600
    assert alerts["revenue_drop"].threshold == pytest.approx(8190)


def test_alerts_do_not_fire_at_their_thresholds(spark):
    # 25 current rows with 2 contracts: conversion exactly 8 %; revenue 900 against 1000.
    rows = [row(i, "2024-02-10T10:00:00", revenue=900 if i == 1 else 0, converted=1 if i <= 2 else 0) for i in range(1, 26)]
    rows.append(row(100, "2024-01-10T10:00:00", revenue=1000))
    params = SliceParams(D(2024, 2, 1), D(2024, 2, 29))
    fired = {r.rule for r in reports.alerts(golden.log(spark, rows), params, golden.spend(spark)).collect()}
    assert "low_conversion" not in fired and "revenue_drop" not in fired


def test_row_gate(spark, log):
    nine = SliceParams(D(2024, 2, 2), D(2024, 3, 31))
    rows = current_slice(log, nine)
    assert rows.count() == 9
    assert channels.roi_trend(rows, golden.spend(spark)).count() == 0
    assert growth.growth_by_country(rows).count() == 0
    assert forecast.revenue_forecast(rows).count() == 0
    assert forecast.forecast_summary(rows).count() == 0
    assert forecast.forecast_with_history(rows).count() == 0


def test_day_gate(spark):
    four_days = [row(i, f"2024-02-0{1 + i % 4}T10:00:00", revenue=100 * i) for i in range(10)]
    assert forecast.forecast_baseline(golden.log(spark, four_days)).count() == 0
    five_days = [row(i, f"2024-02-0{1 + i % 5}T10:00:00", revenue=100 * i) for i in range(10)]
    b = forecast.forecast_baseline(golden.log(spark, five_days)).first()
    assert b.days_used == 5
    # Daily revenue: day d holds i = d and d + 5, so it sums to 100 * (2 d + 5).
    assert b.baseline == pytest.approx(sum(100 * (2 * d + 5) for d in range(5)) / 5)


def test_top_k_ties_go_to_the_lesser_name(spark):
    rows = [row(i, "2024-02-10T10:00:00", country=f"C{9 - i}", revenue=500) for i in range(10)]
    top = breakdowns.top_countries_by_revenue(golden.log(spark, rows))
    assert [r.country for r in top.collect()] == [f"C{i}" for i in range(8)]


def test_loose_input(spark):
    # Made-up records: a missing revenue, two time precisions and an unparseable time.
    rows = [
        row(1, "2024-02-10T10:00:00"),
        row(2, "2024-02-10T10:00:00.123456", revenue=None),
        row(3, "2025-02-30T10:00:00"),
        row(3, "2025-02-30T10:00:00"),
    ]
    raw = golden.raw_log(spark, rows)
    log = golden.log(spark, rows)
    got = {r.seq: r for r in log.collect()}
    assert len(got) == 3
    assert got[2].revenue == 0 and got[2].ts == dt.datetime(2024, 2, 10, 10, 0, 0, 123456)
    assert got[3].ts is None
    audit = {r.rule: r.violations for r in quality.audit_log(
        received_log(raw),
        raw, golden.prices(spark), golden.spend(spark), golden.prefixes(spark)).collect()}
    assert audit["invalid_timestamp"] == 1
    assert audit["repeated_delivery"] == 1
    assert audit["revenue_missing"] == 1


def test_timestamp_layouts(spark):
    texts = [
        ("2024-02-10T10:00:00", True),
        ("2024-02-10T10:00:00.5", True),
        ("2024-02-10T10:00:00.1234567", False),
        ("2024-02-10 10:00:00", False),
        (" 2024-02-10T10:00:00", False),
        ("2024-02-10T10:00:00\n", False),
        ("2024-02-10T25:00:00", False),
        ("2025-02-30T10:00:00", False),
        ("1714557600", False),
        ("n/a", False),
        ("", False),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    parsed = [r.ts is not None for r in df.select(parse_event_time("t").alias("ts")).collect()]
    assert parsed == [ok for _, ok in texts]


def test_rounding_forms(spark):
    df = spark.createDataFrame([(1.15,), (1.25,)], "x double")
    exact = [r[0] for r in df.select(round1_exact("x")).collect()]
    scaled = [r[0] for r in df.select(round1_scaled("x")).collect()]
    assert exact == [1.1, 1.2]
    assert scaled == [1.2, 1.2]


def test_compact_money(spark):
    df = spark.createDataFrame([(999,), (1000,), (1000000,), (-1500,), (14400,)], "x bigint")
    assert [r[0] for r in df.select(money_compact("x")).collect()] == ["$999", "$1.0k", "$1000.0k", "$-1500", "$14.4k"]


def test_service_labels(spark):
    rows = [row(1, "2024-02-10T10:00:00", request="/contact-us.php"), row(2, "2024-02-10T10:00:00", request="/webinar.php")]
    log = golden.log(spark, rows)
    labels = {r.value: r.label for r in filter_options(log).where("kind = 'service'").collect()}
    assert labels == {"/contact-us.php": "Contact-us", "/webinar.php": "Webinar"}
    assert tuple(resolve_service_label(log, "Webinar").first()) == ("Webinar", "/webinar.php")
    assert resolve_service_label(log, "webinar").count() == 0


def test_extreme_dates(spark, log):
    everything = SliceParams(D(1, 1, 1), dt.date.max)
    assert current_slice(log, everything).count() == 13
    p = kpis.period_comparison(log, everything).first()
    assert p.prev_rows == 0 and p.revenue_change_pct == 0.0


def test_distinct_visitors_within_tolerance(spark):
    from pyspark.sql import functions as F

    rows = spark.range(0, 30000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, "A").when(F.col("id") % 3 == 1, "B").otherwise(None).alias("country"),
        F.concat(F.lit("10.21."), (F.col("id") % 997).cast("string"), F.lit("."), (F.col("id") % 7).cast("string")).alias("ip_address"),
    )
    small = spark.createDataFrame([(1, "C", "10.1.1.1"), (2, "C", "10.1.1.1"), (3, "C", None)], "seq long, country string, ip_address string")
    got = {r.country: (r.visitors, r.leads) for r in breakdowns.distinct_visitors_approx(rows.unionByName(small)).collect()}
    exact = {
        r.country: (r.v, r.n)
        for r in rows.unionByName(small).where("country IS NOT NULL").groupBy("country")
        .agg(F.countDistinct("ip_address").alias("v"), F.count(F.lit(1)).alias("n")).collect()
    }
    assert set(got) == set(exact)
    for c, (v, n) in exact.items():
        est, leads = got[c]
        assert leads == n
        assert abs(est - v) <= (2 if v < 40 else 0.05 * v)


def test_results_do_not_depend_on_the_session_time_zone(spark, log):
    expected = kpis.kpi_summary(current_slice(log, GOLDEN_RANGE)).first()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert kpis.kpi_summary(current_slice(log, GOLDEN_RANGE)).first() == expected
            p = kpis.period_comparison(log, GOLDEN_RANGE).first()
            assert (p.prev_rows, p.prev_revenue) == (2, 8600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_slice_by_service_label(spark, log):
    from leadlens.operators.slices import current_slice_by_label

    by_label = current_slice_by_label(log, GOLDEN_RANGE, "Storeaudit")
    assert sorted(r.seq for r in by_label.collect()) == [7, 9]
    assert current_slice_by_label(log, GOLDEN_RANGE, "storeaudit").count() == 0


def test_revenue_reconciliation_finds_rule_breaks(spark):
    rows = golden.raw_rows() + [
        # Made-up rule break: a converted lead on a 3600 service logged at 3000.
        row(50, "2024-02-10T10:00:00", request="/routeplanner.php", converted=1, revenue=3000),
    ]
    got = {
        (r.month, r.request): r
        for r in breakdowns.revenue_reconciliation(current_slice(golden.log(spark, rows), GOLDEN_RANGE), golden.prices(spark)).collect()
    }
    planner = got[("2024-02", "/routeplanner.php")]
    assert (planner.contracts, planner.revenue, planner.expected_revenue, planner.difference, planner.mismatched_rows) == (2, 6600, 7200, -600, 1)
    others = [r for k, r in got.items() if k != ("2024-02", "/routeplanner.php")]
    assert all(r.mismatched_rows == 0 and r.difference == 0 for r in others)


def test_country_spellings_group_by_normal_form(spark):
    decomposed = "Côte d'Ivoire"
    rows = [
        row(1, "2024-02-10T10:00:00", country="Côte d'Ivoire"),
        row(2, "2024-02-10T10:00:00", country="Côte d'Ivoire"),
        row(3, "2024-02-10T10:00:00", country=" CÔTE D'IVOIRE"),
        row(4, "2024-02-10T10:00:00", country=decomposed),
        row(5, "2024-02-10T10:00:00", country="Kenya"),
        row(6, "2024-02-10T10:00:00", country=None),
    ]
    got = {r.spelling: r for r in quality.country_spellings(golden.log(spark, rows)).collect()}
    assert set(got) == {"Côte d'Ivoire", " CÔTE D'IVOIRE", decomposed, "Kenya"}
    ivoire = got[decomposed]
    assert (ivoire.key, ivoire.canonical, ivoire.key_rows, ivoire.spellings) == ("côte d'ivoire", "Côte d'Ivoire", 4, 3)
    assert (got["Kenya"].canonical, got["Kenya"].spellings) == ("Kenya", 1)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    # Made-up rows inside the hour that Los Angeles skips in spring.
    times = ["2026-03-08T01:59:59", "2026-03-08T02:10:00", "2026-03-08T02:39:28", "2026-03-08T03:05:00"]
    rows = [golden.row(k, t, country="A", revenue=10**k) for k, t in enumerate(times)]
    found = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            log = golden.log(spark, rows)
            texts = sorted(r[0] for r in log.select(iso_text("ts")).collect())
            found.append((texts, [tuple(r) for r in half_split(log).collect()]))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0][0] == times
    assert found[0][1][0][-1] == 11
