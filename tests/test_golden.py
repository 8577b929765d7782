"""Golden figures of the thirteen-row log over 2024-02-01 to 2024-03-31, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from leadlens.operators import breakdowns, channels, forecast, growth, kpis, trends
from leadlens.operators.slices import current_slice, previous_slice
from leadlens.operators.measures import rollup
from leadlens.params import SliceParams
from leadlens.plans import reports
from leadlens.plans.chart_labels import chart_labels
from tests import golden
from tests.golden import GOLDEN_RANGE

D = dt.date


@pytest.fixture(scope="module")
def log(spark):
    return golden.log(spark).cache()


@pytest.fixture(scope="module")
def cur(log):
    return current_slice(log, GOLDEN_RANGE)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_slice_and_previous_period(log, cur):
    assert sorted(r.seq for r in cur.collect()) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert sorted(r.seq for r in previous_slice(log, GOLDEN_RANGE).collect()) == [2, 12]


def test_kpi_summary(cur):
    k = kpis.kpi_summary(cur).first()
    assert (k.leads, k.revenue, k.contracts) == (10, 14500, 6)
    assert k.avg_satisfaction == pytest.approx(3.6)
    assert k.avg_deal_value == pytest.approx(2416.6667, abs=1e-4)
    assert k.conversion_rate == pytest.approx(60)
    assert (k.webinar_signups, k.whitepaper_downloads) == (2, 1)


def test_net_roi(spark, cur):
    r = kpis.net_roi(cur, golden.spend(spark)).first()
    assert r.total_spend == 21100
    assert r.net_roi == pytest.approx(-31.2796, abs=1e-4)


def test_period_comparison(log):
    p = kpis.period_comparison(log, GOLDEN_RANGE).first()
    assert (p.prev_rows, p.prev_revenue, p.prev_contracts) == (2, 9100, 2)
    assert p.revenue_change_pct == pytest.approx(59.3407, abs=1e-4)
    assert p.contracts_change_pct == pytest.approx(200)
    assert (p.revenue_direction, p.contracts_direction) == ("up", "up")


def test_period_comparison_one_country(log):
    kenya = SliceParams(GOLDEN_RANGE.start, GOLDEN_RANGE.end, country="Kenya")
    p = kpis.period_comparison(log, kenya).first()
    assert (p.revenue, p.prev_revenue) == (7000, 9100)
    assert p.revenue_change_pct == pytest.approx(-23.0769, abs=1e-4)
    assert p.revenue_direction == "down"
    like = kpis.period_comparison(log, kenya, like_for_like=True).first()
    assert like.prev_revenue == 2500
    assert like.revenue_change_pct == pytest.approx(180, abs=1e-4)


def test_top_market_and_countries(cur):
    assert kpis.top_market(cur).first().top_country == "Kenya"
    assert [tuple(r) for r in breakdowns.requests_by_country(cur).collect()] == [
        ("Kenya", 5),
        ("Botswana", 4),
        ("Nigeria", 1),
    ]
    assert [tuple(r) for r in breakdowns.top_countries_by_revenue(cur).collect()] == [
        ("Kenya", 7000),
        ("Botswana", 6600),
        ("Nigeria", 900),
    ]


def test_revenue_by_industry(cur):
    rows = {r.industry_sector: (r.revenue, r.share_pct) for r in breakdowns.revenue_by_industry(cur).collect()}
    assert rows["Government"][0] == 6600 and rows["Government"][1] == pytest.approx(45.5172, abs=1e-4)
    assert rows["Financial"][1] == pytest.approx(24.8276, abs=1e-4)
    assert rows["Healthcare"][1] == pytest.approx(17.2414, abs=1e-4)
    assert rows["Retail"][1] == pytest.approx(6.2069, abs=1e-4)
    assert rows["SME"] == (900, pytest.approx(6.2069, abs=1e-4))
    assert rows["Manufacturing"] == (0, 0.0)


def test_revenue_by_service(spark, cur):
    rows = {r.service_name: (r.revenue, r.deals) for r in breakdowns.revenue_by_service(cur, golden.prices(spark)).collect()}
    assert rows == {
        "Store Audit": (6600, 1),
        "Route Planner": (3600, 1),
        "Crate Hire": (2500, 1),
        "Site Visit": (1800, 2),
        "Webinar": (0, 1),
        "Whitepaper": (0, 0),
    }


def test_revenue_by_channel(cur):
    rows = {r.marketing_source: (r.revenue, r.leads) for r in breakdowns.revenue_by_channel(cur).collect()}
    assert rows == {
        "trade_press": (9100, 2),
        "search_ads": (4500, 4),
        "walk_in": (900, 1),
        "newsletter": (0, 2),
        "online_event": (0, 1),
    }


def test_roi_and_cost_per_lead(spark, cur):
    roi = as_dict(channels.roi_by_channel(cur, golden.spend(spark)), "channel", "roi")
    assert roi["Trade Press"] == pytest.approx(13.75)
    assert roi["Search Ads"] == pytest.approx(-50)
    assert roi["Newsletter"] == roi["Partner"] == roi["Online Event"] == -100
    assert len(roi) == 5
    cpl = as_dict(channels.cost_per_lead(cur, golden.spend(spark)), "channel", "cpl")
    assert cpl == {"Partner": 0, "Newsletter": 750, "Search Ads": 2250, "Online Event": 2000, "Trade Press": 4000}


def test_roi_trend(spark, cur):
    rows = {(r.month, r.channel): r.roi for r in channels.roi_trend(cur, golden.spend(spark)).collect()}
    assert rows == {
        ("2024-02", "Newsletter"): -100,
        ("2024-02", "Search Ads"): 3500,
        ("2024-02", "Trade Press"): 4900,
        ("2024-02", "Online Event"): -100,
        ("2024-03", "Newsletter"): -100,
        ("2024-03", "Search Ads"): 800,
        ("2024-03", "Trade Press"): 13100,
    }


def test_daily_and_monthly_trends(cur):
    sat = as_dict(trends.satisfaction_trend(cur), "day", "avg_satisfaction")
    assert sat == {
        D(2024, 2, 1): 4,
        D(2024, 2, 5): 5,
        D(2024, 2, 14): 3,
        D(2024, 2, 20): 3.5,
        D(2024, 3, 2): 5,
        D(2024, 3, 10): 1,
        D(2024, 3, 15): 3,
        D(2024, 3, 20): 4,
        D(2024, 3, 31): 4,
    }
    assert as_dict(trends.monthly_revenue(cur), "month", "revenue") == {"2024-02": 6100, "2024-03": 8400}
    assert as_dict(trends.daily_revenue(cur), "day", "revenue") == {
        D(2024, 2, 1): 0,
        D(2024, 2, 5): 3600,
        D(2024, 2, 14): 0,
        D(2024, 2, 20): 2500,
        D(2024, 3, 2): 6600,
        D(2024, 3, 10): 0,
        D(2024, 3, 15): 0,
        D(2024, 3, 20): 900,
        D(2024, 3, 31): 900,
    }


def test_growth_by_country(cur):
    assert [tuple(r) for r in growth.growth_by_country(cur).collect()] == [("Kenya", -5.6)]


def test_forecast(cur):
    b = forecast.forecast_baseline(cur).first()
    assert b.baseline == pytest.approx(1557.1429, abs=1e-4)
    assert (b.days_used, b.last_day, b.last_revenue) == (7, D(2024, 3, 31), 900)
    f = forecast.revenue_forecast(cur).orderBy("i").collect()
    assert [r.label for r in f] == [f"Apr 0{i}" for i in range(1, 8)]
    expected = [1572.7143, 1588.2857, 1603.8571, 1619.4286, 1635, 1650.5714, 1666.1429]
    assert [r.forecast for r in f] == pytest.approx(expected, abs=1e-4)
    s = forecast.forecast_summary(cur).first()
    assert s.total == pytest.approx(11336)
    assert s.daily_average == pytest.approx(1619.4286, abs=1e-4)
    assert s.growth_pct == pytest.approx(74.7460, abs=1e-4)
    assert s.outlook == "increase"
    history = forecast.forecast_with_history(cur).collect()
    assert sum(r.series == "history" for r in history) == 9
    assert sum(r.series == "forecast" for r in history) == 7


def test_breakdowns_sum_to_total_revenue(cur):
    total = kpis.kpi_summary(cur).first().revenue
    for df in [
        breakdowns.revenue_by_country(cur),
        breakdowns.revenue_by_industry(cur),
        breakdowns.revenue_by_channel(cur),
        trends.monthly_revenue(cur),
        trends.daily_revenue(cur),
    ]:
        assert sum(r.revenue for r in df.collect()) == total


def test_kpi_cards_and_headlines(spark, log):
    cards = reports.kpi_cards(log, GOLDEN_RANGE, golden.spend(spark)).collect()
    assert len(cards) == 21
    by = {(c.report, c.label): c for c in cards}
    assert by[("overview", "Revenue in period")].value_text == "$14,500"
    assert by[("overview", "Revenue in period")].direction == "up"
    assert by[("overview", "Best country")].value_text == "Kenya"
    assert by[("overview", "Visitor rating")].value_text == "3.6/5"
    assert by[("sales", "New contracts")].delta_pct == pytest.approx(200)
    assert by[("advertising", "Return on budget")].value_text == "-31.3%"
    lines = {r.report: r for r in reports.headlines(log, GOLDEN_RANGE, golden.spend(spark)).collect()}
    assert set(lines) == {"overview", "sales", "marketing", "advertising", "executive", "caption"}
    assert lines["overview"].headline == "$14,500 revenue from 6 contracts"
    assert lines["caption"].subtitle == "10 records"


def test_report_datasets_are_written(spark, log, tmp_path):
    figures = reports.run_report(
        "executive", log, GOLDEN_RANGE, golden.prices(spark), golden.spend(spark), out_dir=str(tmp_path)
    ).first()
    assert figures.revenue == 14500 and figures.total_spend == 21100
    growth_rows = spark.read.parquet(str(tmp_path / "growth_by_country")).collect()
    assert [tuple(r) for r in growth_rows] == [("Kenya", -5.6)]
    assert spark.read.parquet(str(tmp_path / "forecast_with_history")).count() == 16


def test_chart_labels(spark, cur):
    rows = chart_labels(rollup(cur), cur, golden.spend(spark)).collect()
    texts = {(r.chart, r.subject): r.label for r in rows}
    assert len(texts) == len(rows) == 3 + 3 + 6 + 5 + 5 + 5 + 1 + 3
    assert texts["requests_by_country", "Kenya"] == "5"
    assert texts["top_countries_by_revenue", "Kenya"] == "$7.0k"
    assert texts["revenue_by_service", "/sitevisit.php"] == "$1.8k"
    assert texts["revenue_by_channel", "walk_in"] == "$900"
    assert texts["roi_by_channel", "search_ads"] == "-50%"
    assert texts["cost_per_lead", "trade_press"] == "$4000"
    assert texts["growth_by_country", "Kenya"] == "-5.6%"
    assert texts["forecast_summary", "total"] == "$11.3k"
    assert texts["forecast_summary", "daily_average"] == "$1.6k"
    assert texts["forecast_summary", "growth_pct"] == "+74.7%"
