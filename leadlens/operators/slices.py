"""Selecting report rows, and the filter choices the reports offer.

Date ranges are written as half-open ranges on ``ts`` itself, which is the
same as comparing calendar dates for a zone-less timestamp but reaches the
Parquet scan as a pushed filter. When the log carries its month partition
column, the range is also stated on it so whole months are pruned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import month_key, ntz_literal, service_label
from leadlens.params import SliceParams
from leadlens.schema import MONTH_PARTITION


def _ts_range(df: DataFrame, start: dt.date, end: dt.date) -> Column:
    cond = F.col("ts") >= ntz_literal(start)
    if end < dt.date.max:
        cond = cond & (F.col("ts") < ntz_literal(end + dt.timedelta(days=1)))
    if MONTH_PARTITION in df.columns:
        cond = cond & F.col(MONTH_PARTITION).between(month_key(start), month_key(end))
    return cond


def date_range(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose calendar date of ``ts`` lies in [start, end]; none when start is after end."""
    if start > end:
        return df.where(F.lit(False))
    return df.where(_ts_range(df, start, end))


def _filters(df: DataFrame, country: str | None, service: str | None) -> DataFrame:
    if country is not None:
        df = df.where(F.col("country") == F.lit(country))
    if service is not None:
        df = df.where(F.col("request") == F.lit(service))
    return df


def current_slice(log: DataFrame, params: SliceParams) -> DataFrame:
    """The current slice: the date range plus the exact country and service filters."""
    return _filters(date_range(log, params.start, params.end), params.country, params.service)


def previous_slice(log: DataFrame, params: SliceParams, like_for_like: bool = False) -> DataFrame:
    """The period of equal length just before the range.

    By default it ignores the country and service filters, so one country is
    compared with all countries; ``like_for_like`` applies them too.
    """
    if params.start > params.end:
        return log.where(F.lit(False))
    prev = params.previous()
    rows = date_range(log, prev.start, prev.end)
    return _filters(rows, params.country, params.service) if like_for_like else rows


def date_bounds(log: DataFrame, floor: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """First and last event date, and the default report range [max(floor, first), last]."""
    days = log.where(F.col("ts").isNotNull()).agg(
        F.min(F.to_date("ts")).alias("first_day"), F.max(F.to_date("ts")).alias("last_day")
    )
    return days.select(
        "first_day",
        "last_day",
        F.when(F.col("first_day").isNotNull(), F.greatest(F.lit(floor.isoformat()).cast("date"), F.col("first_day")))
        .alias("default_start"),
        F.col("last_day").alias("default_end"),
    )


def filter_options(log: DataFrame) -> DataFrame:
    """Every distinct country and every distinct service path with its label."""
    countries = (
        log.where(F.col("country").isNotNull())
        .select(F.col("country").alias("value"))
        .distinct()
        .select(F.lit("country").alias("kind"), "value", F.col("value").alias("label"))
    )
    services = (
        log.select(F.col("request").alias("value"))
        .distinct()
        .select(F.lit("service").alias("kind"), "value", service_label("value").alias("label"))
    )
    return countries.unionByName(services)


def service_paths(log: DataFrame) -> DataFrame:
    """Every service label with the path that it selects: the least of those that carry it."""
    paths = log.select("request").distinct()
    return paths.groupBy(service_label("request").alias("label")).agg(F.min("request").alias("path"))


def resolve_service_label(log: DataFrame, label: str) -> DataFrame:
    """The least service path whose label equals ``label`` exactly; no row when none does."""
    paths = log.select("request").distinct().where(service_label("request") == F.lit(label))
    return paths.agg(F.min("request").alias("path")).where(F.col("path").isNotNull()).select(
        F.lit(label).alias("label"), "path"
    )


def current_slice_by_label(log: DataFrame, params: SliceParams, label: str) -> DataFrame:
    """The current slice with the service chosen by its display label.

    The label resolves to the least path carrying it (see
    ``resolve_service_label``); the rows are kept by a semi-join with that
    one-row result, so nothing is fetched to the driver. ``params.service``
    must be unset.
    """
    if params.service is not None:
        raise ValueError("give either a service path or a service label, not both")
    path = resolve_service_label(log, label).select(F.col("path").alias("request"))
    return current_slice(log, params).join(path, "request", "left_semi")
