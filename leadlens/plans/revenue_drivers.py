"""What drove the change in revenue since the previous period: which groups of leads, and whether more or better ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import ntz_literal
from leadlens.operators.measures import row_count, sum0
from leadlens.params import SliceParams

DIMENSIONS = ["country", "request", "marketing_source", "industry_sector"]
COUNTERS = ["leads", "contracts", "revenue"]


def _exact(name: str) -> Column:
    # Products of two bigints exceed a bigint.
    return F.col(name).cast("decimal(19,0)")


def revenue_drivers(roll: DataFrame, params: SliceParams) -> DataFrame:
    """One row per set of dimensions and combination of their values in either period.

    ``roll`` is the rollup of the date range and of the period before it (see ``measures.rollup``). ``dimensions``
    names the set; columns outside it are null, and null is also a value of its own. The row with no dimensions is
    always there. ``leads_effect`` is the change in revenue that more or fewer leads explain at the earlier revenue
    per lead, and ``value_effect`` the rest. Without any earlier row, the current figures stand for the earlier ones.
    The filters of ``params`` are not used.
    """
    is_current = F.col("ts") >= ntz_literal(params.start)

    def counters(prefix: str, within: Column) -> list[Column]:
        return [
            row_count(roll, within).alias(f"{prefix}leads"),
            sum0(F.when(within, F.col("converted_to_contract"))).alias(f"{prefix}contracts"),
            sum0(F.when(within, F.col("revenue"))).alias(f"{prefix}revenue"),
        ]

    # The sixteen sets are formed from one row per combination, not from every day of the rollup.
    combined = roll.groupBy(*DIMENSIONS).agg(*counters("", is_current), *counters("prev_", ~is_current))
    sums = [sum0(f"{prefix}{name}").alias(f"{prefix}{name}") for prefix in ("", "prev_") for name in COUNTERS]
    named = F.concat_ws(",", *(F.when(F.grouping(d) == 0, d) for d in DIMENSIONS)).alias("dimensions")
    sets = combined.cube(*DIMENSIONS).agg(named, *sums).where("dimensions != ''")
    # Grouping sets give no row over no input, an aggregate without keys does.
    everything = combined.agg(*sums).select(F.lit("").alias("dimensions"), *(F.lit(None).cast("string").alias(d) for d in DIMENSIONS), "*")
    rows = everything.unionByName(sets)

    nothing_before = roll.agg(row_count(roll, ~is_current).alias("rows")).select(F.col("rows") == 0).scalar()
    rows = rows.withColumns({f"prev_{name}": F.when(nothing_before, F.col(name)).otherwise(F.col(f"prev_{name}")) for name in COUNTERS})
    before = _exact("prev_leads")
    more = (_exact("leads") - before) * _exact("prev_revenue")
    better = _exact("revenue") * before - _exact("leads") * _exact("prev_revenue")
    effect = lambda part, otherwise: F.when(F.col("prev_leads") > 0, part.cast("double") / F.col("prev_leads")).otherwise(otherwise)
    return rows.select(
        "dimensions",
        *DIMENSIONS,
        *COUNTERS,
        *(f"prev_{name}" for name in COUNTERS),
        effect(more, F.col("revenue").cast("double")).alias("leads_effect"),
        effect(better, F.lit(0.0)).alias("value_effect"),
    )
