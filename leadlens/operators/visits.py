"""Visitors over time: their sessions, and how leads convert by the month their network was first seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import first_octets, month_of, ratio
from leadlens.operators.measures import sum0


def _joined(parts: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Join neighbouring parts of sessions that are at most ``gap`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    starts = F.col("first.ts") > F.lag("last.ts").over(in_order) + F.lit(gap)
    parts = parts.withColumn("starts", F.coalesce(starts.cast("int"), F.lit(1)))
    parts = parts.withColumn("session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [sum0(c).alias(c) for c in ("requests", "contracts", "revenue")]
    return parts.groupBy(*keys, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums)


def visitor_sessions(log: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per session: a visitor's requests with no pause longer than ``gap``.

    A visitor is one exact address. Requests are joined within each day first, and the days' sessions
    after that, so a very busy address is spread over as many tasks as it has days.
    """
    rows = log.where("ts is not null and ip_address is not null").select(
        "ip_address",
        F.to_date("ts").alias("day"),
        F.struct("ts", "seq", "request", "marketing_source").alias("first"),
        F.struct("ts", "seq", "request").alias("last"),
        F.lit(1).alias("requests"),
        F.col("converted_to_contract").alias("contracts"),
        "revenue",
    )
    sessions = _joined(_joined(rows, ["ip_address", "day"], gap).drop("session"), ["ip_address"], gap)
    return sessions.select(
        "ip_address",
        F.col("first.ts").alias("started_at"),
        F.col("last.ts").alias("ended_at"),
        "requests",
        F.col("first.request").alias("landing_page"),
        F.col("last.request").alias("exit_page"),
        F.col("first.marketing_source").alias("marketing_source"),
        "contracts",
        "revenue",
    )


def cohort_conversion(log: DataFrame) -> DataFrame:
    """Leads, contracts and revenue by the month in which the visitor's network was first seen.

    A network is the first two numbers of a dotted address. The returning figures count only later
    months than the first. Rows without a time or a valid address do not count.
    """
    numbers = F.split("ip_address", r"\.")
    valid = F.col("ip_address").rlike(r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z") & F.forall(numbers, lambda n: n.try_cast("int") <= 255)
    rows = log.where(F.col("ts").isNotNull() & valid).withColumns({"network": first_octets("ip_address"), "month": month_of("ts")})
    # One row per network and month; what follows works on this small table.
    monthly = rows.groupBy("network", "month").agg(
        F.count("*").alias("leads"), sum0("converted_to_contract").alias("contracts"), sum0("revenue").alias("revenue")
    )
    monthly = monthly.withColumn("first_month", F.min("month").over(Window.partitionBy("network")))
    later = F.col("month") > F.col("first_month")
    figures = ("leads", "contracts", "revenue")
    cohorts = monthly.groupBy("first_month").agg(
        F.count_if(~later).alias("networks"),
        *(sum0(c).alias(c) for c in figures),
        *(sum0(F.when(later, F.col(c))).alias(f"returning_{c}") for c in figures),
    )
    return cohorts.select(
        "first_month",
        "networks",
        *figures,
        ratio("contracts", "leads", 100.0).alias("conversion_rate"),
        *(f"returning_{c}" for c in figures),
        ratio("returning_contracts", "returning_leads", 100.0).alias("returning_conversion_rate"),
    )


def time_to_contract(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per channel and day since the first visit: visitors who sign that day, and the share signed by then.

    A visitor is an address; the channel of its first visit counts. Visitors who have not signed by ``as_of`` may
    still do so: they are at risk up to the days they have been seen for, and the share is the product-limit estimate.
    Rows without an address or a valid time, and visitors whose first visit has no channel, are left out.
    """
    seen = log.where(F.col("ip_address").isNotNull() & (F.col("ts") < F.lit(as_of).cast("timestamp_ntz")))
    visitors = seen.groupBy("ip_address").agg(
        F.min_by("marketing_source", F.struct("ts", "seq")).alias("marketing_source"),
        F.min("ts").alias("entry"),
        F.min(F.when(F.col("converted_to_contract") == 1, F.col("ts"))).alias("contract"),
    )
    last = F.coalesce("contract", F.lit(as_of).cast("timestamp_ntz"))
    days = visitors.where("marketing_source is not null").groupBy(
        "marketing_source", F.extract(F.lit("DAY"), last - F.col("entry")).cast("bigint").alias("day")
    ).agg(F.count("*").alias("visitors"), F.count("contract").alias("signed"))
    # Windows run over one row per channel and day.
    channel = Window.partitionBy("marketing_source")
    at_risk = F.sum("visitors").over(channel.orderBy(F.desc("day"))).alias("at_risk")
    steps = days.select("marketing_source", "day", at_risk, "signed").where("signed > 0")
    unsigned = F.product(1 - F.col("signed") / F.col("at_risk")).over(channel.orderBy("day"))
    return steps.select("marketing_source", "day", "at_risk", "signed", (1 - unsigned).alias("signed_share"))
