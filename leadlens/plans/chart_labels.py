"""The text beside each bar of the dashboard's charts and beside its forecast figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import cost_text, count_text, money_compact, percent_text
from leadlens.operators import breakdowns, channels, forecast, growth
from leadlens.params import Gates


def _labels(chart: str, bars: DataFrame, subject: Column, value: str, text: Column) -> DataFrame:
    return bars.select(F.lit(chart).alias("chart"), subject.alias("subject"), F.col(value).cast("double").alias("value"), text.alias("label"))


def chart_labels(roll: DataFrame, slice_rows: DataFrame, spend: DataFrame, gates: Gates = Gates()) -> DataFrame:
    """(chart, subject, value, label) of every bar, from a rollup of the slice; growth reads its rows.

    The summary of the forecast has one row for each of its figures.
    """
    country, request, source = F.col("country"), F.col("request"), F.col("marketing_source")
    money = money_compact("revenue")
    parts = [
        _labels("requests_by_country", breakdowns.requests_by_country(roll), country, "requests", count_text("requests")),
        _labels("top_countries_by_revenue", breakdowns.top_countries_by_revenue(roll), country, "revenue", money),
        _labels("revenue_by_service", breakdowns.revenue_by_request(roll), request, "revenue", money),
        _labels("revenue_by_channel", breakdowns.revenue_by_channel(roll), source, "revenue", money),
        _labels("roi_by_channel", channels.roi_by_channel(roll, spend), source, "roi", percent_text("roi", 0)),
        _labels("cost_per_lead", channels.cost_per_lead(roll, spend), source, "cpl", cost_text("cpl")),
        _labels("growth_by_country", growth.growth_by_country(slice_rows, gates=gates), country, "growth_rate", percent_text("growth_rate")),
    ]
    summary = forecast.forecast_summary(roll, gates)
    texts = {"total": money_compact("total"), "daily_average": money_compact("daily_average"), "growth_pct": percent_text("growth_pct", signed=True)}
    parts += [_labels("forecast_summary", summary, F.lit(figure), figure, text) for figure, text in texts.items()]
    return reduce(DataFrame.union, parts)
