"""Headline KPIs: one-row summaries, period comparisons and the country-month grid.

Every KPI is built from additive counters (rows, sums, rating sum and count),
so Spark aggregates them partially on each executor and the same counters can
be kept current by a streaming aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import direction, month_of, ntz_literal, pct_change, ratio
from leadlens.operators.measures import rated_count, rating_sum, row_count, sum0
from leadlens.operators.slices import date_range
from leadlens.params import SliceParams

KPI_COLUMNS = [
    "leads",
    "revenue",
    "contracts",
    "avg_satisfaction",
    "avg_deal_value",
    "conversion_rate",
    "webinar_signups",
    "whitepaper_downloads",
]


def counter_aggs(rows: DataFrame) -> list[Column]:
    """Additive counters behind the KPIs, over fact rows or a rollup of them."""
    return [
        row_count(rows).alias("leads"),
        sum0("revenue").alias("revenue"),
        sum0("converted_to_contract").alias("contracts"),
        rating_sum(rows).alias("rating_sum"),
        rated_count(rows).alias("rating_count"),
        sum0("webinar_registration").alias("webinar_signups"),
        sum0("whitepaper_download").alias("whitepaper_downloads"),
    ]


def kpi_counters(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Counters per group (or one row over everything when no key is given)."""
    if keys:
        return rows.groupBy(*keys).agg(*counter_aggs(rows))
    return rows.agg(*counter_aggs(rows))


def avg_satisfaction() -> Column:
    return ratio("rating_sum", "rating_count").alias("avg_satisfaction")


def kpis_from_counters(counters: DataFrame, *keys: str) -> DataFrame:
    """Finish counters into KPIs: averages and rates are 0 when their base is 0."""
    return counters.select(
        *keys,
        "leads",
        "revenue",
        "contracts",
        avg_satisfaction(),
        ratio("revenue", "contracts").alias("avg_deal_value"),
        ratio("contracts", "leads", 100.0).alias("conversion_rate"),
        "webinar_signups",
        "whitepaper_downloads",
    )


def kpi_summary(slice_rows: DataFrame) -> DataFrame:
    """Exactly one row of headline KPIs over the given rows, also when there are none."""
    return kpis_from_counters(kpi_counters(slice_rows))


def net_roi(slice_rows: DataFrame, spend: DataFrame) -> DataFrame:
    """Total spend of every channel (never prorated) and the net return of the rows' revenue on it."""
    total_spend = spend.select(F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint")).scalar()
    return slice_rows.agg(sum0("revenue").alias("revenue")).select(
        total_spend.alias("total_spend"),
        "revenue",
        pct_change("revenue", total_spend).alias("net_roi"),
    )


def period_comparison(log: DataFrame, params: SliceParams, like_for_like: bool = False) -> DataFrame:
    """Current revenue and contracts against the previous period of equal length.

    Both periods come from one scan of their joint (adjacent) date range. An
    empty previous period takes the current values, so its change is 0.
    """
    if params.start > params.end:
        both = log.where(F.lit(False)).withColumn("is_cur", F.lit(False)).withColumn(
            "is_prev", F.lit(False)
        )
    else:
        prev = params.previous()
        both = date_range(log, prev.start, params.end)
        in_filters = F.lit(True)
        if params.country is not None:
            in_filters = in_filters & (F.col("country") == F.lit(params.country))
        if params.service is not None:
            in_filters = in_filters & (F.col("request") == F.lit(params.service))
        in_filters = F.coalesce(in_filters, F.lit(False))
        cur_start = ntz_literal(params.start)
        is_prev = F.col("ts") < cur_start
        if like_for_like:
            is_prev = is_prev & in_filters
        both = both.select(
            ((F.col("ts") >= cur_start) & in_filters).alias("is_cur"),
            is_prev.alias("is_prev"),
            "revenue",
            "converted_to_contract",
        )
    agg = both.agg(
        sum0(F.when(F.col("is_cur"), F.col("revenue"))).alias("revenue"),
        sum0(F.when(F.col("is_cur"), F.col("converted_to_contract"))).alias("contracts"),
        F.count_if(F.col("is_prev")).alias("prev_rows"),
        sum0(F.when(F.col("is_prev"), F.col("revenue"))).alias("prev_revenue_raw"),
        sum0(F.when(F.col("is_prev"), F.col("converted_to_contract"))).alias("prev_contracts_raw"),
    )
    empty_prev = F.col("prev_rows") == 0
    agg = agg.select(
        "revenue",
        "contracts",
        "prev_rows",
        F.when(empty_prev, F.col("revenue")).otherwise(F.col("prev_revenue_raw")).alias("prev_revenue"),
        F.when(empty_prev, F.col("contracts"))
        .otherwise(F.col("prev_contracts_raw"))
        .alias("prev_contracts"),
    )
    return agg.select(
        "*",
        pct_change("revenue", "prev_revenue").alias("revenue_change_pct"),
        pct_change("contracts", "prev_contracts").alias("contracts_change_pct"),
    ).select(
        "*",
        direction("revenue_change_pct").alias("revenue_direction"),
        direction("contracts_change_pct").alias("contracts_direction"),
    )


def top_market(slice_rows: DataFrame) -> DataFrame:
    """The country with the most revenue (ties to the least name), or '--' and 0 when none."""
    by_country = (
        slice_rows.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(sum0("revenue").alias("revenue"))
    )
    best = by_country.agg(
        F.min_by(
            F.struct("country", "revenue"), F.struct((-F.col("revenue")).alias("r"), F.col("country"))
        ).alias("best")
    )
    return best.select(
        F.coalesce(F.col("best.country"), F.lit("--")).alias("top_country"),
        F.coalesce(F.col("best.revenue"), F.lit(0).cast("bigint")).alias("revenue"),
    )


def kpi_grid_country_month(log: DataFrame) -> DataFrame:
    """KPIs per (country, month) over the whole log, with the change from the preceding calendar month."""
    counters = kpi_counters(
        log.where(F.col("ts").isNotNull() & F.col("country").isNotNull()),
        "country",
        month_of("ts").alias("month"),
    )
    grid = counters.select(
        "country",
        "month",
        "leads",
        "revenue",
        "contracts",
        avg_satisfaction(),
        ratio("contracts", "leads", 100.0).alias("conversion_rate"),
    )
    following = grid.select(
        "country",
        month_of(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1)).alias("month"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = grid.join(following, ["country", "month"], "left").withColumn(
        "prev_revenue", F.coalesce("prev_revenue", F.lit(0).cast("bigint"))
    )
    return joined.withColumn("revenue_change_pct", pct_change("revenue", "prev_revenue"))
