"""Measures that read the same on fact rows and on a pre-aggregated rollup of them.

A rollup (see ``rollup``) holds one row per (day, country, service, channel,
sector) with additive counters under the fact column names: ``revenue`` and
the flags hold sums, ``satisfaction_rating`` the sum of the ratings. Three
counters have their own columns: ``_rows`` (fact rows), ``_rated`` (non-null
ratings) and ``_engaged`` (rows with an engagement flag). ``ts`` holds the
start of the day, so day and month expressions read the same on both. Operators
aggregate through these helpers, so they accept either input: the reports
scan a slice once into a rollup and derive every dataset from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.schema import MONTH_PARTITION

ROWS = "_rows"
RATED = "_rated"
ENGAGED = "_engaged"
ROLLUP_KEYS = ["ts", "country", "request", "marketing_source", "industry_sector"]


def is_rollup(df: DataFrame) -> bool:
    return ROWS in df.columns


def sum0(c: str | Column) -> Column:
    """Sum as bigint, 0 over no rows."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def row_count(df: DataFrame, cond: Column | None = None) -> Column:
    """Number of fact rows (meeting ``cond`` when given)."""
    if is_rollup(df):
        return sum0(F.col(ROWS) if cond is None else F.when(cond, F.col(ROWS)))
    if cond is None:
        return F.count(F.lit(1))
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rated_count(df: DataFrame, cond: Column | None = None) -> Column:
    """Number of non-null ratings (on rows meeting ``cond`` when given)."""
    if is_rollup(df):
        return sum0(F.col(RATED) if cond is None else F.when(cond, F.col(RATED)))
    rating = F.col("satisfaction_rating")
    return F.count(rating if cond is None else F.when(cond, rating))


def rating_sum(df: DataFrame) -> Column:
    return sum0("satisfaction_rating")


def mean_rating(df: DataFrame) -> Column:
    """Mean of the non-null ratings; null when there are none."""
    n = rated_count(df)
    return F.when(n > 0, rating_sum(df).cast("double") / n.cast("double"))


def engaged_count(df: DataFrame) -> Column:
    """Rows with a webinar registration or a whitepaper download."""
    if is_rollup(df):
        return sum0(ENGAGED)
    return row_count(df, (F.col("webinar_registration") == 1) | (F.col("whitepaper_download") == 1))


def rollup(rows: DataFrame) -> DataFrame:
    """Pre-aggregate fact rows to one row per (day, country, service, channel, sector).

    The partial aggregation runs on every executor before the shuffle, so the
    rollup of a slice costs one scan and its size grows with the number of
    groups, not with the number of rows.
    """
    if is_rollup(rows):
        return rows
    carry = [MONTH_PARTITION] if MONTH_PARTITION in rows.columns else []
    day = F.to_date("ts").cast("timestamp_ntz").alias("ts")
    engaged = (F.col("webinar_registration") == 1) | (F.col("whitepaper_download") == 1)
    return rows.groupBy(day, *ROLLUP_KEYS[1:], *carry).agg(
        F.count(F.lit(1)).alias(ROWS),
        sum0("revenue").alias("revenue"),
        sum0("converted_to_contract").alias("converted_to_contract"),
        sum0("satisfaction_rating").alias("satisfaction_rating"),
        F.count("satisfaction_rating").alias(RATED),
        sum0("webinar_registration").alias("webinar_registration"),
        sum0("whitepaper_download").alias("whitepaper_download"),
        F.count_if(F.coalesce(engaged, F.lit(False))).alias(ENGAGED),
    )
