"""The headline figures of the reports for every filter choice at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import ntz_literal, pct_change
from leadlens.operators.kpis import counter_aggs, kpis_from_counters
from leadlens.operators.measures import row_count, sum0
from leadlens.params import SliceParams


def report_cube(roll: DataFrame, services: DataFrame, spend: DataFrame, params: SliceParams) -> DataFrame:
    """One row per pair of a country and a service that has rows in the date range; null stands for all.

    ``roll`` is the rollup of the range and of the period before it (see ``measures.rollup``), and ``services`` lists
    each display label with the path it selects. Every row holds the figures that the reports show with its choice as
    their filters: the period before is compared over all countries and services, and spend is never prorated.
    The row for all countries and services is always there. The filters of ``params`` are not used.
    """
    start = ntz_literal(params.start)
    current = roll.where(F.col("ts") >= start)
    pairs = current.cube("country", "request").agg(F.grouping("country").alias("any_country"), F.grouping("request").alias("any_service"), *counter_aggs(current))
    chosen = pairs.where("any_country = 1 or country is not null")
    by_service = chosen.where("any_service = 0").join(services.select("label", F.col("path").alias("request")), "request")
    counters = by_service.select("country", F.col("label").alias("service"), *pairs.columns[4:])
    counters = counters.union(chosen.where("any_service = 1 and any_country = 0").select("country", F.lit(None), *pairs.columns[4:]))
    # Grouping sets give no row over no input, an aggregate without keys does.
    counters = counters.union(current.agg(*counter_aggs(current)).select(F.lit(None), F.lit(None), "*"))

    earlier = roll.where(F.col("ts") < start)
    earlier = earlier.agg(row_count(earlier).alias("rows"), sum0("revenue").alias("revenue"), sum0("converted_to_contract").alias("contracts"))
    before = earlier.select(F.struct("*")).scalar()

    def change(figure: str):
        base = F.when(before["rows"] == 0, F.col(figure)).otherwise(before[figure])
        return pct_change(figure, base).alias(f"{figure}_change_pct")

    kpis = kpis_from_counters(counters, "country", "service")
    total_spend = spend.select(sum0("spend")).scalar()
    return kpis.select(
        "country",
        "service",
        "leads",
        "revenue",
        change("revenue"),
        "contracts",
        change("contracts"),
        "avg_satisfaction",
        "avg_deal_value",
        "conversion_rate",
        "webinar_signups",
        "whitepaper_downloads",
        pct_change("revenue", total_spend).alias("net_roi"),
    )
