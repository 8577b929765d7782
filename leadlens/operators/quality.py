"""Validation report of the raw log: how many records break each data rule.

All rule counts come from one pass over the de-duplicated records, as
``count_if`` columns of a single aggregate; the dimension lookups are
broadcast joins against tables of a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import first_octets, normal_form, ntz_literal

# Industry sectors the producer is allowed to send.
KNOWN_SECTORS = (
    "Banking",
    "Public Sector",
    "Small Business",
    "Health",
    "Retail",
    "Energy",
    "Education",
    "Logistics",
)

RULES = [
    "repeated_delivery",
    "invalid_timestamp",
    "future_timestamp",
    "bad_status",
    "unknown_country",
    "unknown_service",
    "unknown_channel",
    "unknown_sector",
    "bad_rating",
    "converted_low_rating",
    "bad_flag",
    "revenue_missing",
    "revenue_mismatch",
    "misplaced_engagement",
    "ip_country_mismatch",
]


def audit_log(
    received: DataFrame,
    deliveries: DataFrame,
    prices: DataFrame,
    spend: DataFrame,
    prefixes: DataFrame,
    sectors: tuple[str, ...] = KNOWN_SECTORS,
    as_of: dt.datetime = dt.datetime(2027, 1, 1),
) -> DataFrame:
    """One row per rule with the number of records that break it (0 when none do).

    ``received`` is the conformed log with what ``conform.received_log`` adds. ``deliveries`` is the raw log; only its
    rows are counted, which Parquet answers from its file footers.
    """
    countries = prefixes.select(F.col("country").alias("_known_country")).distinct()
    rows = (
        received.join(prices.select("request", F.col("price").alias("_price")), "request", "left")
        .join(
            spend.select(F.col("marketing_source"), F.lit(True).alias("_known_channel")),
            "marketing_source",
            "left",
        )
        .join(countries, F.col("country") == F.col("_known_country"), "left")
        .join(
            prefixes.select(F.col("prefix").alias("_prefix"), F.col("country").alias("_ip_country")),
            first_octets("ip_address") == F.col("_prefix"),
            "left",
        )
    )
    rating = F.col("satisfaction_rating")
    flags = ["converted_to_contract", "webinar_registration", "whitepaper_download"]
    expected_revenue = F.coalesce(F.col("_price"), F.lit(0)) * F.col("converted_to_contract")
    checks = {
        "invalid_timestamp": F.col("ts").isNull(),
        "future_timestamp": F.col("ts") > ntz_literal(as_of),
        "bad_status": F.col("status_code") != 200,
        "unknown_country": F.col("_known_country").isNull(),
        "unknown_service": F.col("_price").isNull(),
        "unknown_channel": F.col("_known_channel").isNull(),
        "unknown_sector": F.col("industry_sector").isNull() | ~F.col("industry_sector").isin(*sectors),
        "bad_rating": rating.isNull() | ~rating.between(1, 5),
        "converted_low_rating": (F.col("converted_to_contract") == 1) & (rating < 4),
        "bad_flag": F.exists(
            F.array(*[F.col(f) for f in flags]), lambda v: v.isNull() | ~v.isin(0, 1)
        ),
        "revenue_missing": F.col("revenue_missing"),
        "revenue_mismatch": ~F.col("revenue_missing") & (F.col("revenue") != expected_revenue),
        "misplaced_engagement": ((F.col("webinar_registration") == 1) & (F.col("request") != "/webinar.php"))
        | ((F.col("whitepaper_download") == 1) & (F.col("request") != "/whitepaper.php")),
        "ip_country_mismatch": F.col("ip_address").isNull()
        | F.col("_ip_country").isNull()
        | (F.col("_ip_country") != F.col("country"))
        | F.col("country").isNull(),
    }
    counts = rows.agg(
        F.count(F.lit(1)).alias("_records"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()],
    )
    counts = counts.withColumn(
        "repeated_delivery", deliveries.select(F.count(F.lit(1))).scalar() - F.col("_records")
    )
    return counts.unpivot([], RULES, "rule", "violations")


def country_spellings(log: DataFrame) -> DataFrame:
    """Raw country spellings grouped by their normal form.

    The key of a spelling is its NFC form, trimmed and lower-cased, so
    spellings that differ only in case, surrounding spaces or Unicode form
    share a key. Each row is one raw spelling with its rows, the key, the
    key's most frequent spelling (ties to the least) as its canonical name,
    and the key's total rows and number of spellings. Spark has no Unicode
    normaliser, so a vectorised Python step normalises the distinct spellings
    only, after the log has been reduced to one row per spelling.
    """
    spellings = log.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    keyed = spellings.withColumn("key", normal_form("country"))
    per_key = Window.partitionBy("key")
    return keyed.select(
        "key",
        F.min_by("country", F.struct((-F.col("rows")).alias("r"), F.col("country"))).over(per_key).alias("canonical"),
        F.col("country").alias("spelling"),
        "rows",
        F.sum("rows").over(per_key).alias("key_rows"),
        F.count(F.lit(1)).over(per_key).alias("spellings"),
    )
