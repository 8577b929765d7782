"""Credit for contract revenue to the channels that brought the visitor before.

A busy address may hold a large part of all visits, so no step compares pairs of visits or gathers
a visitor in one task. Each visitor's time line is swept in days: running sums inside a day start from
what the days before it add up to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import pct_change
from leadlens.operators.measures import sum0
from leadlens.operators.ordered import running_sum

# What happens at one moment, in this order: a look-back begins, visits, a look-back ends.
BEGIN, VISIT, END = 0, 1, 2
CREDIT = "decimal(28,12)"  # exact, so that what begins and ends cancels


def _look_backs(visits: DataFrame, window: dt.timedelta) -> DataFrame:
    """For each contract: its channel and revenue, the number of visits in its look-back, and the first one's channel."""
    contracts = visits.where("converted = 1")
    visit = visits.select("visitor", "seq", F.col("ts").alias("at"), F.lit(VISIT).alias("kind"), "channel", F.lit(1).alias("visits"), "converted")
    begin = contracts.select("visitor", "seq", (F.col("ts") - F.lit(window)).alias("at"), F.lit(BEGIN), F.lit(None), F.lit(0), "converted")
    events = visit.union(begin).withColumn("day", F.to_date("at"))
    counted = running_sum(events, "visitor", "day", ["at", "kind"], "visits", "so_far")

    # The next visit on the same day, or else the first of the next day that has any.
    backwards = Window.partitionBy("visitor", "day").orderBy(F.desc("at"), F.desc("kind"), F.desc("seq"))
    later_days = Window.partitionBy("visitor").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("visitor", "day").agg(F.min(F.when(F.col("kind") == VISIT, F.struct("at", "seq", "channel")))["channel"].alias("opening"))
    days = days.select("visitor", "day", F.last("opening", ignorenulls=True).over(later_days).alias("next_opening"))
    following = F.last("channel", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    found = counted.withColumn("following", following).where("converted = 1").join(days, ["visitor", "day"])
    begins = F.col("kind") == BEGIN
    spans = found.groupBy("visitor", "seq").agg(
        (F.max(F.when(~begins, F.col("so_far"))) - F.max(F.when(begins, F.col("so_far")))).alias("visits"),
        F.max(F.when(begins, F.coalesce("following", "next_opening"))).alias("first_channel"),
    )
    return contracts.join(spans, ["visitor", "seq"])


def channel_attribution(log: DataFrame, spend: DataFrame, window: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Each channel's credit for contract revenue: by first touch, last touch and equal shares, against its spend.

    A visitor is one exact address. The touches of a contract are the visitor's rows up to ``window`` before it, and the
    contract's own. Its revenue goes to the earliest touch's channel (of several the least ``seq``), to its own, and in
    equal parts to every touch's. Each kind of credit adds up to the revenue of all contracts. ``linear_roi`` is 0 for
    unpaid channels and null for unlisted ones. Rows without a time, address or channel do not count.
    """
    visits = log.where("ts is not null and ip_address is not null and marketing_source is not null").select(
        F.col("ip_address").alias("visitor"), "seq", "ts", F.col("marketing_source").alias("channel"), F.col("converted_to_contract").alias("converted"), "revenue"
    )
    contracts = _look_backs(visits, window)
    share = (F.col("revenue").cast(CREDIT) / F.col("visits")).cast(CREDIT)
    # While look-backs are open, every visit earns each one's share.
    begin = contracts.select("visitor", (F.col("ts") - F.lit(window)).alias("at"), F.lit(BEGIN).alias("kind"), F.lit(None).cast("string").alias("channel"), share.alias("value"))
    end = contracts.select("visitor", "ts", F.lit(END), F.lit(None), (-share).cast(CREDIT))
    visit = visits.select("visitor", "ts", F.lit(VISIT), "channel", F.lit(0).cast(CREDIT))
    events = begin.union(end).union(visit).withColumn("day", F.to_date("at"))
    linear = running_sum(events, "visitor", "day", ["at", "kind"], "value", "credit").where(F.col("kind") == VISIT)

    zero = F.lit(0).cast("bigint")
    nothing = F.lit(0).cast("double")
    credits = linear.groupBy("channel").agg(F.sum("credit").cast("double").alias("linear")).select("channel", zero.alias("first_touch"), zero.alias("last_touch"), "linear")
    credits = credits.union(contracts.select("first_channel", "revenue", zero, nothing)).union(contracts.select("channel", zero, "revenue", nothing))
    totals = credits.groupBy(F.col("channel").alias("marketing_source")).agg(
        sum0("first_touch").alias("first_touch"), sum0("last_touch").alias("last_touch"), F.sum("linear").alias("linear")
    )
    roi = F.when(F.col("spend").isNotNull(), pct_change("linear", "spend")).alias("linear_roi")
    return totals.join(spend.select("marketing_source", "spend"), "marketing_source", "left").select("marketing_source", "first_touch", "last_touch", "linear", roi)
