"""Marketing channel economics: totals, ROI, cost per lead and the monthly ROI trend.

The slice is aggregated per channel first, and only the small aggregate meets
the channel budget table, so the facts are never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import (
    channel_label,
    month_of,
    pct_change,
    ratio,
    round1_exact,
)
from leadlens.operators.measures import row_count, sum0
from leadlens.params import Gates
from leadlens.sources.tables import paid_channels


def _by_channel(slice_rows: DataFrame) -> DataFrame:
    return (
        slice_rows.where(F.col("marketing_source").isNotNull())
        .groupBy("marketing_source")
        .agg(
            row_count(slice_rows).alias("leads"),
            sum0("revenue").alias("revenue"),
            sum0("converted_to_contract").alias("contracts"),
        )
    )


def _with_channels(channels: DataFrame, slice_rows: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    joined = channels.join(_by_channel(slice_rows), "marketing_source", "left")
    return joined.select(
        "marketing_source",
        "spend",
        F.coalesce("leads", zero).alias("leads"),
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("contracts", zero).alias("contracts"),
    )


def channel_totals(slice_rows: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend, revenue and leads for every paid channel, also those without rows."""
    return _with_channels(paid_channels(spend), slice_rows).select(
        "marketing_source", "spend", "revenue", "leads"
    )


def paid_traffic(slice_rows: DataFrame, spend: DataFrame) -> DataFrame:
    """Slice rows that came through a paid channel (a semi-join, so no row is repeated)."""
    return slice_rows.join(
        paid_channels(spend).select("marketing_source"), "marketing_source", "left_semi"
    )


def roi_by_channel(slice_rows: DataFrame, spend: DataFrame) -> DataFrame:
    """(revenue - spend) / spend * 100 per paid channel, unrounded; -100 without leads."""
    totals = channel_totals(slice_rows, spend)
    return totals.select(
        "marketing_source",
        channel_label("marketing_source").alias("channel"),
        pct_change("revenue", "spend").alias("roi"),
    )


def cost_per_lead(slice_rows: DataFrame, spend: DataFrame) -> DataFrame:
    """spend / leads per paid channel, 0 without leads."""
    totals = channel_totals(slice_rows, spend)
    return totals.select(
        "marketing_source",
        channel_label("marketing_source").alias("channel"),
        ratio("spend", "leads").alias("cpl"),
        "leads",
    )


def channel_performance(slice_rows: DataFrame, spend: DataFrame) -> DataFrame:
    """Every listed channel, paid or not, with its funnel and economics."""
    rows = _with_channels(spend, slice_rows)
    return rows.select(
        "marketing_source",
        "spend",
        "leads",
        "revenue",
        "contracts",
        ratio("contracts", "leads", 100.0).alias("conversion_rate"),
        pct_change("revenue", "spend").alias("roi"),
        ratio("spend", "leads").alias("cpl"),
    )


def roi_trend(
    slice_rows: DataFrame, spend: DataFrame, cost_per_lead: int = 50, gates: Gates = Gates()
) -> DataFrame:
    """Monthly ROI per paid channel, costing each lead at a flat rate, rounded to one decimal.

    Empty when the slice has fewer than ``gates.min_rows`` rows, counted over
    all channels: the gate is summed from the same (month, channel) aggregate,
    so the facts are scanned once.
    """
    monthly = slice_rows.groupBy(month_of("ts").alias("month"), "marketing_source").agg(
        sum0("revenue").alias("revenue"), row_count(slice_rows).alias("leads")
    )
    # The gate sums the (month, channel) aggregate, not rows.
    gated = monthly.withColumn("slice_rows", F.sum("leads").over(Window.partitionBy())).where(
        F.col("slice_rows") >= gates.min_rows
    )
    paid = gated.join(paid_channels(spend).select("marketing_source"), "marketing_source", "left_semi")
    cost = F.col("leads") * F.lit(cost_per_lead)
    return paid.select(
        "month",
        "marketing_source",
        channel_label("marketing_source").alias("channel"),
        "revenue",
        "leads",
        round1_exact(pct_change("revenue", cost)).alias("roi"),
    )


def monthly_channel_kpis(slice_rows: DataFrame) -> DataFrame:
    """Leads, revenue, contracts and conversion per (month, channel as stored)."""
    monthly = (
        slice_rows.where(F.col("marketing_source").isNotNull())
        .groupBy(month_of("ts").alias("month"), "marketing_source")
        .agg(
            row_count(slice_rows).alias("leads"),
            sum0("revenue").alias("revenue"),
            sum0("converted_to_contract").alias("contracts"),
        )
    )
    return monthly.withColumn("conversion_rate", ratio("contracts", "leads", 100.0))
