"""Operators read the same on fact rows and on their rollup."""

from __future__ import annotations

import os

import pytest

from leadlens.operators import breakdowns, channels, forecast, kpis, trends
from leadlens.operators.measures import rollup
from leadlens.operators.slices import current_slice
from leadlens.params import SliceParams
from leadlens.sources.tables import conformed_log, dimension
from tests.compare import diff

PARAMS = SliceParams()


def cases(prices, spend):
    return {
        "kpi_summary": kpis.kpi_summary,
        "top_market": kpis.top_market,
        "requests_by_country": breakdowns.requests_by_country,
        "revenue_by_country": breakdowns.revenue_by_country,
        "revenue_by_industry": breakdowns.revenue_by_industry,
        "revenue_by_service": lambda d: breakdowns.revenue_by_service(d, prices),
        "revenue_by_channel": breakdowns.revenue_by_channel,
        "service_funnel": lambda d: breakdowns.service_funnel(d, prices),
        "country_counters": breakdowns.country_counters,
        "channel_performance": lambda d: channels.channel_performance(d, spend),
        "roi_trend": lambda d: channels.roi_trend(d, spend),
        "monthly_channel_kpis": channels.monthly_channel_kpis,
        "satisfaction_trend": trends.satisfaction_trend,
        "daily_kpi_series": trends.daily_kpi_series,
        "trailing_revenue_average": trends.trailing_revenue_average,
        "monthly_industry_share": trends.monthly_industry_share,
        "engagement_trend": trends.engagement_trend,
        "forecast_with_history": forecast.forecast_with_history,
        "forecast_summary": forecast.forecast_summary,
        "forecast_by_country": forecast.forecast_by_country,
    }


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    if not os.path.isdir(tables):
        tables = os.path.join(data_dir, "sf0.001")
    rows = current_slice(conformed_log(spark, tables), PARAMS)
    return rows, rollup(rows).cache(), dimension(spark, tables, "service_prices"), dimension(spark, tables, "channel_spend")


@pytest.mark.parametrize("name", list(cases(None, None)))
def test_rollup_gives_the_same_result(inputs, name):
    rows, roll, prices, spend = inputs
    op = cases(prices, spend)[name]
    assert diff([tuple(r) for r in op(rows).collect()], [tuple(r) for r in op(roll).collect()]) == []
