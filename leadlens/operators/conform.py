"""Conforming the raw log: one row per arrival key, typed event time, revenue never null."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import ntz_literal, parse_event_time
from leadlens.schema import LOG_COLUMNS, RAW_LOG_SCHEMA


def received_log(raw: DataFrame) -> DataFrame:
    """The conformed log with ``sent_time`` (the text of a time that cannot be read) and ``revenue_missing``.

    Redelivered records repeat their ``seq`` with identical values in every
    column, so a batch drops exact copies with ``distinct()``: a hash aggregate
    with a map-side partial step, cheaper than keeping the first row per key,
    which Spark plans as two sorts. A stream keeps one row per ``seq`` with
    streaming de-duplication, whose state holds only the keys.
    """
    return typed_deliveries(raw.dropDuplicates(["seq"]) if raw.isStreaming else raw.distinct())


def typed_deliveries(raw: DataFrame) -> DataFrame:
    """The columns of ``received_log`` for every raw row, redelivered records included."""
    timed = raw.withColumn("ts", parse_event_time("timestamp"))
    return timed.withColumns(
        {
            "sent_time": F.when(F.col("ts").isNull(), F.col("timestamp")),
            "revenue_missing": F.col("revenue").isNull(),
            "revenue": F.coalesce(F.col("revenue"), F.lit(0).cast("bigint")),
        }
    ).select(*LOG_COLUMNS, "sent_time", "revenue_missing")


def as_received(received: DataFrame) -> DataFrame:
    """Raw log rows again, for rows whose time cannot be read."""
    revenue = F.when(~F.col("revenue_missing"), F.col("revenue"))
    return received.withColumns({"timestamp": F.col("sent_time"), "revenue": revenue}).select(*RAW_LOG_SCHEMA.fieldNames())


def conform_log(raw: DataFrame) -> DataFrame:
    """Turn raw request-log rows into the conformed log, one row per ``seq``.

    ``timestamp`` text becomes ``ts`` (null when it is not an ISO local
    date-time) and a missing revenue becomes 0. Text is kept exactly as
    received and no row is dropped for a bad value.
    """
    return received_log(raw).select(*LOG_COLUMNS)


def clamp_future(
    log: DataFrame,
    as_of: dt.datetime = dt.datetime(2027, 1, 1),
    offset: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Move event times later than ``as_of`` to ``as_of - offset``.

    ``clamped`` tells whether a row was moved; a time equal to ``as_of`` stays,
    and a null time stays null. Applying it twice changes nothing more.
    """
    limit = ntz_literal(as_of)
    moved = F.coalesce(F.col("ts") > limit, F.lit(False))
    target = ntz_literal(as_of - offset)
    return log.select(
        "seq",
        F.when(moved, target).otherwise(F.col("ts")).alias("ts"),
        moved.alias("clamped"),
    )
