"""The five dashboard reports, their alerts, KPI cards, headlines and targets.

All report figures come from one aggregate over the joint date range of the
current and previous periods (``report_figures``): one scan yields the KPIs
of every report. The datasets each report shows are written as Parquet
tables next to it, one folder per dataset.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import (
    count_text,
    delta_text,
    direction,
    money_full,
    ntz_literal,
    one_decimal,
    pct_change,
    percent_text,
    ratio,
)
from leadlens.operators import breakdowns, channels, forecast, growth, trends
from leadlens.operators.kpis import top_market
from leadlens.operators.measures import rated_count, rollup, row_count, sum0
from leadlens.operators.slices import current_slice, date_range
from leadlens.params import AlertThresholds, Gates, SliceParams


def _in_filters(params: SliceParams) -> Column:
    cond = F.lit(True)
    if params.country is not None:
        cond = cond & (F.col("country") == F.lit(params.country))
    if params.service is not None:
        cond = cond & (F.col("request") == F.lit(params.service))
    return F.coalesce(cond, F.lit(False))


def both_periods(log: DataFrame, params: SliceParams) -> DataFrame:
    """Rows of the previous and the current date range together (adjacent, so one range scan)."""
    if params.start > params.end:
        return log.where(F.lit(False))
    return date_range(log, params.previous().start, params.end)


def report_figures(log: DataFrame, params: SliceParams, spend: DataFrame) -> DataFrame:
    """One row with every figure the reports show, from a single scan of both periods.

    ``log`` may be fact rows or a rollup of them (see ``measures.rollup``).
    """
    if params.start > params.end:
        rows = log.where(F.lit(False))
        is_cur = F.lit(False)
        is_prev = F.lit(False)
    else:
        rows = both_periods(log, params)
        cur_start = ntz_literal(params.start)
        is_cur = (F.col("ts") >= cur_start) & _in_filters(params)
        is_prev = F.col("ts") < cur_start

    def cur(c: str) -> Column:
        return F.when(is_cur, F.col(c))

    agg = rows.agg(
        row_count(rows, is_cur).alias("leads"),
        sum0(cur("revenue")).alias("revenue"),
        sum0(cur("converted_to_contract")).alias("contracts"),
        sum0(cur("satisfaction_rating")).alias("rating_sum"),
        rated_count(rows, is_cur).alias("rating_count"),
        sum0(cur("webinar_registration")).alias("webinar_signups"),
        sum0(cur("whitepaper_download")).alias("whitepaper_downloads"),
        row_count(rows, is_prev).alias("prev_rows"),
        sum0(F.when(is_prev, F.col("revenue"))).alias("prev_revenue_raw"),
        sum0(F.when(is_prev, F.col("converted_to_contract"))).alias("prev_contracts_raw"),
    )
    total_spend = spend.select(F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint")).scalar()
    top = top_market(current_slice(log, params)).select("top_country").scalar()
    empty_prev = F.col("prev_rows") == 0
    figures = agg.select(
        "leads",
        "revenue",
        "contracts",
        ratio("rating_sum", "rating_count").alias("avg_satisfaction"),
        ratio("revenue", "contracts").alias("avg_deal_value"),
        ratio("contracts", "leads", 100.0).alias("conversion_rate"),
        "webinar_signups",
        "whitepaper_downloads",
        "prev_rows",
        F.when(empty_prev, F.col("revenue")).otherwise(F.col("prev_revenue_raw")).alias("prev_revenue"),
        F.when(empty_prev, F.col("contracts")).otherwise(F.col("prev_contracts_raw")).alias("prev_contracts"),
        total_spend.alias("total_spend"),
        top.alias("top_country"),
    )
    return figures.select(
        "*",
        pct_change("revenue", "prev_revenue").alias("revenue_change_pct"),
        pct_change("contracts", "prev_contracts").alias("contracts_change_pct"),
        pct_change("revenue", "total_spend").alias("net_roi"),
    ).select("*", direction("revenue_change_pct").alias("revenue_direction"))


REPORT_COLUMNS = {
    "overview": [
        "revenue",
        "revenue_change_pct",
        "revenue_direction",
        "contracts",
        "avg_deal_value",
        "avg_satisfaction",
        "top_country",
        "leads",
    ],
    "sales": [
        "revenue",
        "revenue_change_pct",
        "contracts",
        "contracts_change_pct",
        "conversion_rate",
        "avg_deal_value",
        "avg_satisfaction",
    ],
    "marketing": [
        "revenue",
        "revenue_change_pct",
        "leads",
        "webinar_signups",
        "whitepaper_downloads",
        "avg_satisfaction",
    ],
    "advertising": ["total_spend", "revenue", "net_roi"],
    "executive": [
        "revenue",
        "revenue_change_pct",
        "total_spend",
        "net_roi",
        "avg_satisfaction",
        "conversion_rate",
    ],
}

Dataset = Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]

# Datasets of each report, as functions of (slice rollup, slice rows, service
# prices, channel spend). All but growth read the small rollup; growth needs
# the rows themselves, in time order.
REPORT_DATASETS: dict[str, dict[str, Dataset]] = {
    "overview": {
        "revenue_by_country": lambda r, s, p, c: breakdowns.revenue_by_country(r),
        "requests_by_country": lambda r, s, p, c: breakdowns.requests_by_country(r),
        "revenue_by_industry": lambda r, s, p, c: breakdowns.revenue_by_industry(r),
    },
    "sales": {
        "top_countries_by_revenue": lambda r, s, p, c: breakdowns.top_countries_by_revenue(r),
        "revenue_by_service": lambda r, s, p, c: breakdowns.revenue_by_service(r, p),
        "monthly_revenue": lambda r, s, p, c: trends.monthly_revenue(r),
    },
    "marketing": {
        "revenue_by_channel": lambda r, s, p, c: breakdowns.revenue_by_channel(r),
        "satisfaction_trend": lambda r, s, p, c: trends.satisfaction_trend(r),
    },
    "advertising": {
        "roi_by_channel": lambda r, s, p, c: channels.roi_by_channel(r, c),
        "cost_per_lead": lambda r, s, p, c: channels.cost_per_lead(r, c),
        "roi_trend": lambda r, s, p, c: channels.roi_trend(r, c),
    },
    "executive": {
        "top_countries_by_revenue": lambda r, s, p, c: breakdowns.top_countries_by_revenue(r),
        "forecast_with_history": lambda r, s, p, c: forecast.forecast_with_history(r),
        "forecast_summary": lambda r, s, p, c: forecast.forecast_summary(r),
        "growth_by_country": lambda r, s, p, c: growth.growth_by_country(s),
    },
}


def report_datasets(
    report: str, log: DataFrame, params: SliceParams, prices: DataFrame, spend: DataFrame
) -> dict[str, DataFrame]:
    """The named datasets of one report, for the same parameters as its figures."""
    slice_rows = current_slice(log, params)
    roll = rollup(slice_rows)
    return {name: build(roll, slice_rows, prices, spend) for name, build in REPORT_DATASETS[report].items()}


def write_datasets(datasets: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> None:
    """Write each dataset to ``<out_dir>/<name>``; independent writes run as concurrent Spark jobs."""

    def write(item: tuple[str, DataFrame]) -> None:
        name, data = item
        data.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, datasets.items()))


def write_report_datasets(
    report: str,
    roll: DataFrame,
    log: DataFrame,
    params: SliceParams,
    prices: DataFrame,
    spend: DataFrame,
    out_dir: str,
) -> None:
    """Write a report's datasets: from the rollup ``roll``, and growth from the rows of ``log``."""
    write_datasets(report_outputs(report, roll, log, params, prices, spend), out_dir)


def report_outputs(
    report: str, roll: DataFrame, log: DataFrame, params: SliceParams, prices: DataFrame, spend: DataFrame
) -> dict[str, DataFrame]:
    """A report's datasets by name, from the rollup ``roll`` and (for growth) the rows of ``log``."""
    cur = current_slice(roll, params)
    slice_rows = current_slice(log, params)
    return {name: build(cur, slice_rows, prices, spend) for name, build in REPORT_DATASETS[report].items()}


def run_report(
    report: str,
    log: DataFrame,
    params: SliceParams,
    prices: DataFrame,
    spend: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """A report's one-row figures; when ``out_dir`` is given, its datasets are written there first.

    Both periods are scanned once into a rollup, which stays cached while the
    datasets are written from it; only growth reads rows. The returned figures
    are one aggregate over the rows of both periods, computed when collected.
    """
    if out_dir is not None:
        roll = rollup(both_periods(log, params)).persist()
        try:
            write_report_datasets(report, roll, log, params, prices, spend, out_dir)
        finally:
            roll.unpersist()
    return report_figures(log, params, spend).select(*REPORT_COLUMNS[report])


def alerts(
    log: DataFrame,
    params: SliceParams,
    spend: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
    gates: Gates = Gates(),
) -> DataFrame:
    """The alerts that fire: low conversion, a revenue drop, and the forecast outlook."""
    fig = report_figures(log, params, spend)
    drop_limit = F.col("prev_revenue").cast("double") * thresholds.min_revenue_ratio
    candidates = fig.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("low_conversion").alias("rule"),
                    F.lit("warning").alias("severity"),
                    F.col("conversion_rate").alias("value"),
                    F.lit(thresholds.min_conversion_pct).alias("threshold"),
                    (F.col("conversion_rate") < thresholds.min_conversion_pct).alias("fired"),
                ),
                F.struct(
                    F.lit("revenue_drop").alias("rule"),
                    F.lit("error").alias("severity"),
                    F.col("revenue").cast("double").alias("value"),
                    drop_limit.alias("threshold"),
                    ((F.col("prev_rows") > 0) & (F.col("revenue").cast("double") < drop_limit)).alias("fired"),
                ),
            )
        )
    )
    outlook = forecast.forecast_summary(current_slice(log, params), gates, thresholds.outlook_band_pct).select(
        F.lit("forecast_outlook").alias("rule"),
        F.when(F.col("outlook") == "increase", "success")
        .when(F.col("outlook") == "decrease", "warning")
        .otherwise("info")
        .alias("severity"),
        F.col("growth_pct").alias("value"),
        F.lit(thresholds.outlook_band_pct).alias("threshold"),
        F.lit(True).alias("fired"),
    )
    return candidates.unionByName(outlook).where("fired").drop("fired")


# (report, label, value, value text, shows change) for each KPI card.
def _cards() -> list[tuple[str, str, Column, Column, bool]]:
    rev, contracts = F.col("revenue"), F.col("contracts")
    sat = F.col("avg_satisfaction")
    sat_text = F.concat(one_decimal(sat), F.lit("/5"))
    deal = F.col("avg_deal_value")
    return [
        ("overview", "Revenue in period", rev, money_full(rev), True),
        ("overview", "New contracts", contracts, count_text(contracts), False),
        ("overview", "Revenue per contract", deal, money_full(deal), False),
        ("overview", "Visitor rating", sat, sat_text, False),
        ("overview", "Best country", F.lit(None), F.col("top_country"), False),
        ("sales", "Revenue won", rev, money_full(rev), True),
        ("sales", "New contracts", contracts, count_text(contracts), True),
        ("sales", "Mean contract", deal, money_full(deal), False),
        ("sales", "Visitor rating", sat, sat_text, False),
        ("marketing", "Revenue from leads", rev, money_full(rev), True),
        ("marketing", "Leads in period", F.col("leads"), count_text(F.col("leads")), False),
        ("marketing", "Webinar registrations", F.col("webinar_signups"), count_text(F.col("webinar_signups")), False),
        (
            "marketing",
            "Whitepapers taken",
            F.col("whitepaper_downloads"),
            count_text(F.col("whitepaper_downloads")),
            False,
        ),
        ("marketing", "Visitor rating", sat, sat_text, False),
        ("advertising", "Channel budget", F.col("total_spend"), money_full(F.col("total_spend")), False),
        ("advertising", "Revenue on budget", rev, money_full(rev), False),
        ("advertising", "Return on budget", F.col("net_roi"), percent_text(F.col("net_roi")), False),
        ("executive", "Revenue in period", rev, money_full(rev), True),
        ("executive", "Net return", F.col("net_roi"), percent_text(F.col("net_roi")), False),
        ("executive", "Visitor rating", sat, sat_text, False),
        ("executive", "Leads won", F.col("conversion_rate"), percent_text(F.col("conversion_rate")), False),
    ]


def kpi_cards(log: DataFrame, params: SliceParams, spend: DataFrame) -> DataFrame:
    """The KPI cards of all five reports: report, label, value, text, change and its direction."""
    fig = report_figures(log, params, spend)
    change = {"New contracts": F.col("contracts_change_pct")}
    structs = []
    for n, (report, label, value, text, has_change) in enumerate(_cards()):
        delta = (change.get(label, F.col("revenue_change_pct")) if has_change else F.lit(None)).cast("double")
        structs.append(
            F.struct(
                F.lit(n + 1).alias("card"),
                F.lit(report).alias("report"),
                F.lit(label).alias("label"),
                value.cast("double").alias("value"),
                text.alias("value_text"),
                delta.alias("delta_pct"),
                F.when(delta.isNotNull(), F.when(delta >= 0, "up").otherwise("down")).alias("direction"),
                F.when(delta.isNotNull(), delta_text(delta)).alias("delta_text"),
            )
        )
    return fig.select(F.inline(F.array(*structs)))


def headlines(log: DataFrame, params: SliceParams, spend: DataFrame) -> DataFrame:
    """A headline and subtitle per report, and the range caption, from the report figures."""
    fig = report_figures(log, params, spend)
    rev = money_full(F.col("revenue"))
    change = F.concat(
        F.when(F.col("revenue_change_pct") >= 0, "Up ").otherwise("Down "),
        one_decimal(F.abs(F.col("revenue_change_pct"))),
        F.lit("% on the previous period"),
    )
    roi = F.concat(F.lit("net ROI "), one_decimal(F.col("net_roi")), F.lit("%"))
    rows = [
        ("overview", F.concat(rev, F.lit(" revenue from "), count_text(F.col("contracts")), F.lit(" contracts")), change),
        (
            "sales",
            F.concat(count_text(F.col("contracts")), F.lit(" contracts closed, worth "), rev),
            F.concat(
                change,
                F.lit("; conversion "),
                one_decimal(F.col("conversion_rate")),
                F.lit("%; average deal "),
                money_full(F.col("avg_deal_value")),
            ),
        ),
        ("marketing", F.concat(rev, F.lit(" revenue across "), count_text(F.col("leads")), F.lit(" leads")), change),
        (
            "advertising",
            F.concat(money_full(F.col("total_spend")), F.lit(" spent, "), rev, F.lit(" returned")),
            F.concat(F.upper(F.substring(roi, 1, 1)), F.substring(roi, 2, 1000)),
        ),
        ("executive", F.concat(rev, F.lit(" revenue, "), roi), change),
        (
            "caption",
            F.lit(f"{params.start.isoformat()} to {params.end.isoformat()}"),
            F.concat(count_text(F.col("leads")), F.lit(" records")),
        ),
    ]
    structs = [
        F.struct(F.lit(r).alias("report"), h.alias("headline"), s.alias("subtitle")) for r, h, s in rows
    ]
    return fig.select(F.inline(F.array(*structs)))


def target_attainment(log: DataFrame, params: SliceParams, spend: DataFrame) -> DataFrame:
    """Each evaluated value against its target: met or not."""
    slice_rows = current_slice(log, params)

    def rows(df: DataFrame, metric: str, subject: Column, value: Column, threshold: float, strict: bool = False):
        v = value.cast("double")
        met = v > threshold if strict else v >= threshold
        return df.select(
            F.lit(metric).alias("metric"),
            subject.alias("subject"),
            v.alias("value"),
            F.lit(threshold).alias("threshold"),
            met.alias("met"),
        )

    fig = report_figures(log, params, spend)
    parts = [
        rows(channels.roi_by_channel(slice_rows, spend), "channel_roi", F.col("marketing_source"), F.col("roi"), 0.0),
        rows(
            channels.roi_trend(slice_rows, spend),
            "monthly_roi",
            F.concat_ws(" ", "month", "marketing_source"),
            F.col("roi"),
            0.0,
        ),
        rows(
            trends.satisfaction_trend(slice_rows).where(F.col("avg_satisfaction").isNotNull()),
            "daily_satisfaction",
            F.date_format("day", "yyyy-MM-dd"),
            F.col("avg_satisfaction"),
            3.5,
        ),
        rows(fig, "avg_deal_value", F.lit("all"), F.col("avg_deal_value"), 3500.0),
        rows(fig, "avg_satisfaction", F.lit("all"), F.col("avg_satisfaction"), 4.0),
        rows(fig, "net_roi", F.lit("all"), F.col("net_roi"), 50.0, strict=True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

