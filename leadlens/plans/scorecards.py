"""Per-country scorecard: the KPIs of each country side by side, with its share and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import ratio
from leadlens.operators.breakdowns import country_counters
from leadlens.operators.growth import growth_rates
from leadlens.operators.kpis import avg_satisfaction
from leadlens.params import Gates


def country_scorecard(slice_rows: DataFrame, gates: Gates = Gates()) -> DataFrame:
    """Leads, revenue and its share, contracts, conversion, satisfaction and growth per country."""
    counters = country_counters(slice_rows)
    # Over the per-country aggregate (one row per country), not over rows.
    all_countries = F.sum("revenue").over(Window.partitionBy())
    card = counters.select(
        "country",
        "leads",
        "revenue",
        ratio("revenue", all_countries, 100.0).alias("revenue_share_pct"),
        "contracts",
        ratio("contracts", "leads", 100.0).alias("conversion_rate"),
        avg_satisfaction(),
    )
    return card.join(growth_rates(slice_rows, gates), "country", "left")
