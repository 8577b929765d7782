"""Daily and monthly series of a slice. Days and months without rows are absent, never zero-filled.

Windows here run over the daily or monthly aggregate, whose size is bounded by
the calendar span of the slice rather than by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import month_of, ratio
from leadlens.operators.kpis import avg_satisfaction, kpi_counters
from leadlens.operators.measures import mean_rating, row_count, sum0


def daily_revenue(slice_rows: DataFrame) -> DataFrame:
    """Revenue per observed calendar day, including days whose revenue is 0."""
    return slice_rows.groupBy(F.to_date("ts").alias("day")).agg(sum0("revenue").alias("revenue"))


def monthly_revenue(slice_rows: DataFrame) -> DataFrame:
    """Revenue per observed calendar month ('YYYY-MM')."""
    return slice_rows.groupBy(month_of("ts").alias("month")).agg(sum0("revenue").alias("revenue"))


def satisfaction_trend(slice_rows: DataFrame) -> DataFrame:
    """Mean of the non-null ratings per observed day (null when a day has none)."""
    return slice_rows.groupBy(F.to_date("ts").alias("day")).agg(
        mean_rating(slice_rows).alias("avg_satisfaction")
    )


def daily_kpi_series(slice_rows: DataFrame) -> DataFrame:
    """Leads, revenue, contracts, satisfaction and conversion per observed day."""
    counters = kpi_counters(slice_rows, F.to_date("ts").alias("day"))
    return counters.select(
        "day",
        "leads",
        "revenue",
        "contracts",
        avg_satisfaction(),
        ratio("contracts", "leads", 100.0).alias("conversion_rate"),
    )


def trailing_revenue_average(slice_rows: DataFrame, days: int = 7) -> DataFrame:
    """For each observed day, the mean revenue of it and up to ``days - 1`` observed days before it."""
    # Over the daily aggregate (one row per observed day), not over rows.
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return daily_revenue(slice_rows).select(
        "day",
        "revenue",
        F.count(F.lit(1)).over(w).cast("int").alias("days_used"),
        F.avg("revenue").over(w).alias("avg_7"),
    )


def monthly_industry_share(slice_rows: DataFrame) -> DataFrame:
    """Each non-null sector's share of its month's revenue (0 when the month's total is 0)."""
    monthly = (
        slice_rows.where(F.col("industry_sector").isNotNull())
        .groupBy(month_of("ts").alias("month"), "industry_sector")
        .agg(sum0("revenue").alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.select("month", "industry_sector", "revenue", ratio("revenue", month_total, 100.0).alias("share_pct"))


def engagement_trend(slice_rows: DataFrame) -> DataFrame:
    """Monthly requests to the webinar and whitepaper pages and the sign-ups and downloads."""
    return slice_rows.groupBy(month_of("ts").alias("month")).agg(
        row_count(slice_rows, F.col("request") == "/webinar.php").alias("webinar_requests"),
        sum0("webinar_registration").alias("webinar_signups"),
        row_count(slice_rows, F.col("request") == "/whitepaper.php").alias("whitepaper_requests"),
        sum0("whitepaper_download").alias("whitepaper_downloads"),
    )
