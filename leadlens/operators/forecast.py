"""Seven-day revenue forecast from the mean of the last observed days.

All windows run over the daily aggregate (one row per observed day, or per
country and day), never over fact rows. Days without rows are skipped, not
counted as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import ratio
from leadlens.operators.measures import row_count, sum0
from leadlens.params import Gates

HORIZON = 7
UPLIFT_PER_DAY = 0.01


def _daily(slice_rows: DataFrame, keys: list[str]) -> DataFrame:
    return slice_rows.groupBy(*keys, F.to_date("ts").alias("day")).agg(
        sum0("revenue").alias("revenue"), row_count(slice_rows).alias("rows")
    )


def _gated_recent(daily: DataFrame, keys: list[str], gates: Gates, last: int) -> DataFrame:
    """Daily rows that pass the gates, numbered from the latest day (rn = 1)."""
    group = Window.partitionBy(*keys)
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("day"))
    numbered = daily.select(
        *keys,
        "day",
        "revenue",
        F.sum("rows").over(group).alias("group_rows"),
        F.count(F.lit(1)).over(group).alias("group_days"),
        F.row_number().over(latest_first).alias("rn"),
    )
    return numbered.where(
        (F.col("group_rows") >= gates.min_rows)
        & (F.col("group_days") >= gates.min_days)
        & (F.col("rn") <= last)
    )


def _baseline(daily: DataFrame, keys: list[str], gates: Gates, days: int) -> DataFrame:
    recent = _gated_recent(daily, keys, gates, days)
    agg = [
        F.avg("revenue").alias("baseline"),
        F.count(F.lit(1)).cast("int").alias("days_used"),
        F.max("day").alias("last_day"),
        F.max_by("revenue", "day").alias("last_revenue"),
    ]
    if keys:
        return recent.groupBy(*keys).agg(*agg)
    return recent.agg(*agg).where(F.col("days_used") > 0)


def forecast_baseline(slice_rows: DataFrame, gates: Gates = Gates(), days: int = 7) -> DataFrame:
    """Mean revenue of the last ``days`` observed days, the last day and its revenue.

    Empty when the slice has fewer than ``gates.min_rows`` rows or fewer than
    ``gates.min_days`` observed days.
    """
    return _baseline(_daily(slice_rows, []), [], gates, days)


def _forecast_values() -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(HORIZON)),
        lambda i: F.col("baseline") * (F.lit(1.0) + i * F.lit(UPLIFT_PER_DAY)),
    )


def _explode_forecast(baseline: DataFrame, keys: list[str]) -> DataFrame:
    steps = baseline.select(
        *keys, "last_day", F.posexplode(_forecast_values()).alias("p", "forecast")
    )
    return steps.select(
        *keys,
        (F.col("p") + 1).cast("int").alias("i"),
        F.date_add("last_day", F.col("p") + 1).alias("day"),
        "forecast",
    )


def revenue_forecast(slice_rows: DataFrame, gates: Gates = Gates()) -> DataFrame:
    """Seven days after the last observed day: baseline * (1 + i * 0.01), labelled like 'Apr 01'."""
    rows = _explode_forecast(forecast_baseline(slice_rows, gates), [])
    return rows.select("i", "day", F.date_format("day", "MMM dd").alias("label"), "forecast")


def forecast_summary(
    slice_rows: DataFrame, gates: Gates = Gates(), band_pct: float = 5.0
) -> DataFrame:
    """Total and daily average of the forecast, growth of day 1 over the last actual day, and an outlook."""
    base = forecast_baseline(slice_rows, gates)
    values = _forecast_values()
    # Summed in day order, left to right, like a running total.
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    first = F.element_at(values, 1)
    last = F.col("last_revenue").cast("double")
    growth = F.when(last > 0, (first - last) / last * 100.0).otherwise(F.lit(0.0))
    summary = base.select(
        total.alias("total"), (total / F.lit(float(HORIZON))).alias("daily_average"), growth.alias("growth_pct")
    )
    return summary.withColumn(
        "outlook",
        F.when(F.col("growth_pct") > band_pct, "increase")
        .when(F.col("growth_pct") < -band_pct, "decrease")
        .otherwise("stable"),
    )


def forecast_with_history(
    slice_rows: DataFrame, gates: Gates = Gates(), history_days: int = 30
) -> DataFrame:
    """The last observed days of revenue followed by the forecast days, as one (series, day, revenue) table."""
    daily = _daily(slice_rows, [])
    history = _gated_recent(daily, [], gates, history_days).select(
        F.lit("history").alias("series"), "day", F.col("revenue").cast("double").alias("revenue")
    )
    forecast = _explode_forecast(_baseline(daily, [], gates, 7), []).select(
        F.lit("forecast").alias("series"), "day", F.col("forecast").alias("revenue")
    )
    return history.unionByName(forecast)


def forecast_by_country(slice_rows: DataFrame, gates: Gates = Gates()) -> DataFrame:
    """The forecast rule applied to each non-null country's rows alone, gates included."""
    daily = _daily(slice_rows.where(F.col("country").isNotNull()), ["country"])
    return _explode_forecast(_baseline(daily, ["country"], gates, 7), ["country"])


def forecast_backtest(slice_rows: DataFrame, gates: Gates = Gates(), days: int = 7) -> DataFrame:
    """Errors of the forecasts that every past day would have made, by days ahead.

    Each observed day forecasts from the rows up to it alone, once those pass the gates. Only
    forecasts for observed days count.
    """
    daily = _daily(slice_rows, [])
    # The windows run over one row per calendar day, not over log rows.
    so_far = Window.partitionBy().orderBy("day")
    origins = daily.select(
        F.col("day").alias("last_day"),
        F.avg("revenue").over(so_far.rowsBetween(1 - days, 0)).alias("baseline"),
        F.sum("rows").over(so_far).alias("seen_rows"),
        F.count("*").over(so_far).alias("seen_days"),
    ).where((F.col("seen_rows") >= gates.min_rows) & (F.col("seen_days") >= gates.min_days))
    ahead = origins.select("last_day", F.posexplode(_forecast_values()).alias("p", "forecast"))
    ahead = ahead.select((F.col("p") + 1).alias("i"), F.date_add("last_day", F.col("p") + 1).alias("day"), "forecast")
    errors = ahead.join(daily, "day").withColumn("error", F.col("forecast") - F.col("revenue"))
    return errors.groupBy("i").agg(
        F.count("*").alias("forecasts"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        ratio(F.sum(F.abs("error")), F.sum("revenue"), 100.0).alias("abs_error_pct"),
    )
