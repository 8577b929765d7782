"""Revenue and request breakdowns of a slice by country, sector, service and channel.

Each is one ``groupBy`` with partial aggregation, so a hot key (a country
holding a third of the rows) is pre-aggregated on every executor before the
shuffle. Top-k results sort the small aggregate (``TakeOrderedAndProject``)
with ties broken by the group key so the result is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import money_compact, money_full, month_of, ratio, service_label
from leadlens.operators.kpis import counter_aggs
from leadlens.operators.measures import engaged_count, row_count, sum0


def requests_by_country(slice_rows: DataFrame, k: int = 8) -> DataFrame:
    """The k countries with the most rows; ties go to the lesser name."""
    counts = (
        slice_rows.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(row_count(slice_rows).alias("requests"))
    )
    return counts.orderBy(F.desc("requests"), F.asc("country")).limit(k)


def revenue_by_country(slice_rows: DataFrame) -> DataFrame:
    """Revenue of every non-null country."""
    return (
        slice_rows.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(sum0("revenue").alias("revenue"))
    )


def top_countries_by_revenue(slice_rows: DataFrame, k: int = 8) -> DataFrame:
    """The k countries with the most revenue; ties go to the lesser name."""
    return revenue_by_country(slice_rows).orderBy(F.desc("revenue"), F.asc("country")).limit(k)


def revenue_by_industry(slice_rows: DataFrame) -> DataFrame:
    """Revenue per non-null sector and its share of the result's total (0 when the total is 0)."""
    by_sector = (
        slice_rows.where(F.col("industry_sector").isNotNull())
        .groupBy("industry_sector")
        .agg(sum0("revenue").alias("revenue"))
    )
    # The window runs over the aggregate (one row per sector), not over facts.
    total = F.sum("revenue").over(Window.partitionBy())
    return by_sector.select("industry_sector", "revenue", ratio("revenue", total, 100.0).alias("share_pct"))


def revenue_by_request(slice_rows: DataFrame) -> DataFrame:
    """Revenue and deals per requested path."""
    return slice_rows.groupBy("request").agg(
        sum0("revenue").alias("revenue"), sum0("converted_to_contract").alias("deals")
    )


def revenue_by_service(slice_rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue and deals per requested path, named by its display name or else its label."""
    by_service = revenue_by_request(slice_rows)
    named = by_service.join(prices.select("request", "display_name"), "request", "left")
    return named.select(
        "request",
        F.coalesce("display_name", service_label("request")).alias("service_name"),
        "revenue",
        "deals",
    )


def revenue_by_channel(slice_rows: DataFrame) -> DataFrame:
    """Revenue and leads per non-null channel, listed or not, kept as stored."""
    return (
        slice_rows.where(F.col("marketing_source").isNotNull())
        .groupBy("marketing_source")
        .agg(sum0("revenue").alias("revenue"), row_count(slice_rows).alias("leads"))
    )


def revenue_labels(slice_rows: DataFrame) -> DataFrame:
    """Revenue per country with its full ('$14,400') and compact ('$14.4k') money text."""
    return revenue_by_country(slice_rows).select(
        "country",
        "revenue",
        money_full("revenue").alias("full_text"),
        money_compact("revenue").alias("compact_text"),
    )


def service_funnel(slice_rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Requests, engagement, contracts, conversion and revenue against list price per path."""
    funnel = slice_rows.groupBy("request").agg(
        row_count(slice_rows).alias("requests"),
        engaged_count(slice_rows).alias("engaged"),
        sum0("converted_to_contract").alias("contracts"),
        sum0("revenue").alias("revenue"),
    )
    priced = funnel.join(prices.select("request", "price"), "request", "left")
    return priced.select(
        "request",
        "requests",
        "engaged",
        "contracts",
        ratio("contracts", "requests", 100.0).alias("conversion_rate"),
        "revenue",
        "price",
        (F.col("price") * F.col("contracts")).alias("expected_revenue"),
    )


def country_counters(slice_rows: DataFrame) -> DataFrame:
    return slice_rows.where(F.col("country").isNotNull()).groupBy("country").agg(*counter_aggs(slice_rows))


def distinct_visitors_approx(slice_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per country (HyperLogLog++), with the exact row count.

    The sketch is merged from per-executor partial sketches, so a country that
    holds most rows costs no more than any other.
    """
    return (
        slice_rows.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.approx_count_distinct("ip_address", rsd).cast("bigint").alias("visitors"),
            F.count(F.lit(1)).alias("leads"),
        )
    )


def revenue_reconciliation(slice_rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Per month and service: logged revenue against list price times contracts.

    ``mismatched_rows`` counts rows whose revenue differs from their own list
    price (0 when unlisted) times the converted flag, so a non-zero
    ``difference`` can be traced to the rows that break the revenue rule.
    Prices are joined to the facts through a broadcast of the small price
    list; the result is one aggregate per (month, request).
    """
    priced = slice_rows.join(prices.select("request", "price"), "request", "left")
    expected_row = F.coalesce(F.col("price"), F.lit(0)) * F.col("converted_to_contract")
    monthly = priced.groupBy(month_of("ts").alias("month"), "request").agg(
        F.count(F.lit(1)).alias("rows"),
        sum0("converted_to_contract").alias("contracts"),
        sum0("revenue").alias("revenue"),
        F.max("price").alias("price"),
        F.count_if(F.coalesce(F.col("revenue") != expected_row, F.lit(False))).alias("mismatched_rows"),
    )
    expected = (F.coalesce(F.col("price"), F.lit(0)) * F.col("contracts")).cast("bigint")
    return monthly.select(
        "month",
        "request",
        "rows",
        "contracts",
        "revenue",
        "price",
        expected.alias("expected_revenue"),
        (F.col("revenue") - expected).alias("difference"),
        "mismatched_rows",
    )
