"""Column names and schemas of the request log and its dimension tables.

A log row is one web request and, at the same time, one sales lead. The raw
log carries its event time as text; the conformed log carries it as a
zone-less timestamp named ``ts``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw request log, in storage order.
RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("marketing_source", T.StringType()),
        T.StructField("industry_sector", T.StringType()),
        T.StructField("satisfaction_rating", T.IntegerType()),
        T.StructField("converted_to_contract", T.IntegerType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("webinar_registration", T.IntegerType()),
        T.StructField("whitepaper_download", T.IntegerType()),
    ]
)

# The fields of one log record, without the arrival key; the live feed
# carries records of this shape as JSON.
RECORD_FIELDS = [f for f in RAW_LOG_SCHEMA.fields if f.name != "seq"]

# Columns of the conformed log: ``ts`` replaces the ``timestamp`` text.
CONFORMED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampNTZType())]
    + [f for f in RAW_LOG_SCHEMA.fields if f.name not in ("seq", "timestamp")]
)
LOG_COLUMNS = CONFORMED_SCHEMA.fieldNames()

# What conforming changes, kept next to the conformed columns: the text of a time that
# cannot be read, and whether the revenue was missing.
RECEIVED_FIELDS = [T.StructField("sent_time", T.StringType()), T.StructField("revenue_missing", T.BooleanType())]

# Storage-only partition column of the written conformed log ("YYYY-MM" of ts).
MONTH_PARTITION = "ts_month"

# Columns of rows ingested from the live feed: keyed by message and position.
FEED_ROW_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + CONFORMED_SCHEMA.fields[1:]
    + [T.StructField("emp", T.StringType()), T.StructField("dept", T.StringType())]
)
FEED_ROW_COLUMNS = FEED_ROW_SCHEMA.fieldNames()

# Dimension tables: service list prices, channel budgets, country networks and
# lead owners.
SERVICE_PRICES = "service_prices"
CHANNEL_SPEND = "channel_spend"
IP_PREFIXES = "ip_prefixes"
LEAD_OWNERS = "lead_owners"
REQUEST_LOG = "request_log"
VISIT_LOG = "visit_log"
FEED_BATCHES = "feed_batches"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
