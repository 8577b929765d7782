"""The visit log for use outside the company: no addresses, and nobody recognisable by month, country and sector."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import month_of

GROUP = ["month", "country", "industry_sector"]
OTHER = "other"
SHARED_SCHEMA = (
    "visitor string, month string, country string, request string, marketing_source string, industry_sector string, "
    "satisfaction_rating int, converted_to_contract int, revenue bigint, webinar_registration int, whitepaper_download int"
)


def _small_groups(rows: DataFrame, k: int) -> DataFrame:
    sizes = rows.groupBy(*GROUP).agg(F.count_distinct("ip_address").alias("visitors"))
    return sizes.where(F.col("visitors") < k).select(*(F.col(c).alias(f"small_{c}") for c in GROUP))


def _in_group(rows: DataFrame, small: DataFrame):
    month, country, sector = (rows[c].eqNullSafe(small[f"small_{c}"]) for c in GROUP)
    return month & country & sector


def shareable_log(log: DataFrame, secret: str, save: Callable[[DataFrame], DataFrame], k: int = 10) -> DataFrame:
    """One row per visit, with a code in place of the address, in groups of at least ``k`` visitors.

    Groups are rows alike in month, country and sector; null is a value. In groups of fewer than ``k`` addresses the
    sector becomes 'other', then in those still too small the country as well. What is small even then is left out,
    as are rows without an address or a valid time.

    A visitor has one code per month, and codes of different months cannot be linked. Whoever knows ``secret`` can
    find the address of a code, also from query plans and event logs, which show it. ``save`` writes a table of group
    names and reads it back, so that the planner knows that it is small.
    """
    rows = log.where("ts is not null and ip_address is not null").withColumn("month", month_of("ts"))
    for merged in (["industry_sector"], ["country", "industry_sector"]):
        small = save(_small_groups(rows, k))
        joined = rows.join(small, _in_group(rows, small), "left")
        renamed = {c: F.when(F.col("small_month").isNotNull(), OTHER).otherwise(F.col(c)) for c in merged}
        rows = joined.withColumns(renamed).select(*rows.columns)
    small = save(_small_groups(rows, k))
    kept = rows.join(small, _in_group(rows, small), "left_anti")
    inner = F.sha2(F.concat_ws("|", F.lit(secret), "month", "ip_address"), 256)
    visitor = F.sha2(F.concat(F.lit(secret), inner), 256).alias("visitor")
    return kept.select(visitor, *(part.split()[0] for part in SHARED_SCHEMA.split(", ")[1:]))
