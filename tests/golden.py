"""A thirteen-row request log and its dimension tables, small enough to check by hand.

All rows are made up for the tests. The report range 2024-02-01 to
2024-03-31 holds exactly ten rows; rows 2, 3, 4 and 13 sit on its edges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators.conform import conform_log
from leadlens.params import SliceParams
from leadlens.schema import RAW_LOG_SCHEMA

GOLDEN_CSV = """\
1,2024-02-05T10:00:00,10.1.1.1,Kenya,/routeplanner.php,200,search_ads,Financial,5,1,3600,0,0
2,2024-01-31T23:59:00,10.2.1.2,Nigeria,/storeaudit.php,200,trade_press,Government,4,1,6600,0,0
3,2024-02-01T00:00:00,10.3.1.3,Botswana,/webinar.php,200,online_event,SME,4,1,0,1,0
4,2024-03-31T23:59:00,10.1.1.4,Kenya,/sitevisit.php,200,walk_in,Retail,4,1,900,0,0
5,2024-02-20T12:00:00,10.1.1.5,Kenya,/whitepaper.php,200,newsletter,SME,2,0,0,0,1
6,2024-02-20T12:00:00,10.1.1.6,Kenya,/cratehire.php,200,trade_press,Healthcare,5,1,2500,0,0
7,2024-03-10T08:30:00,10.1.1.7,Kenya,/storeaudit.php,200,search_ads,Financial,1,0,0,0,0
8,2024-02-14T09:00:00,10.3.1.8,Botswana,/routeplanner.php,200,search_ads,Retail,3,0,0,0,0
9,2024-03-02T15:00:00,10.3.1.9,Botswana,/storeaudit.php,200,trade_press,Government,5,1,6600,0,0
10,2024-03-15T11:00:00,10.3.1.10,Botswana,/webinar.php,200,newsletter,Manufacturing,3,0,0,1,0
11,2024-03-20T16:45:00,10.2.1.11,Nigeria,/sitevisit.php,200,search_ads,SME,4,1,900,0,0
12,2024-01-15T10:00:00,10.1.1.12,Kenya,/cratehire.php,200,partner,Financial,5,1,2500,0,0
13,2024-04-01T00:00:00,10.2.1.13,Nigeria,/routeplanner.php,200,partner,Healthcare,4,1,3600,0,0
"""

GOLDEN_RANGE = SliceParams(dt.date(2024, 2, 1), dt.date(2024, 3, 31))

PRICES = [
    ("/routeplanner.php", 3600, "Route Planner"),
    ("/cratehire.php", 2500, "Crate Hire"),
    ("/storeaudit.php", 6600, "Store Audit"),
    ("/sitevisit.php", 900, "Site Visit"),
    ("/webinar.php", 0, None),
    ("/whitepaper.php", 0, None),
]
SPEND = [
    ("search_ads", 9000),
    ("trade_press", 8000),
    ("online_event", 2000),
    ("newsletter", 1500),
    ("walk_in", 0),
    ("partner", 600),
]
PREFIXES = [
    ("10.3", "Botswana"),
    ("10.2", "Nigeria"),
    ("10.1", "Kenya"),
    ("10.40", "Peru"),
]
OWNERS = [
    (i, f"owner_{i}", dept)
    for i, dept in enumerate(
        ["Sales"] * 3 + ["Marketing"] * 2 + ["Advertising"] * 2 + ["Support"] * 2
    )
]


def raw_rows() -> list[tuple]:
    out = []
    for line in GOLDEN_CSV.strip().splitlines():
        f = line.split(",")
        out.append(
            (int(f[0]), f[1], f[2], f[3], f[4], int(f[5]), f[6], f[7], int(f[8]), int(f[9]), int(f[10]), int(f[11]), int(f[12]))
        )
    return out


def raw_log(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else raw_rows(), RAW_LOG_SCHEMA)


def log(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return conform_log(raw_log(spark, rows))


def prices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRICES, "request string, price bigint, display_name string")


def spend(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SPEND, "marketing_source string, spend bigint")


def prefixes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PREFIXES, "prefix string, country string")


def owners(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(OWNERS, "slot int, emp string, dept string")


def row(seq: int, ts: str, country: str = "Kenya", revenue: int = 0, converted: int = 0, **kw) -> tuple:
    """One raw log row with defaults for the fields a test does not care about."""
    return (
        seq,
        ts,
        kw.get("ip", "10.1.1.1"),
        country,
        kw.get("request", "/webinar.php"),
        200,
        kw.get("source", "search_ads"),
        kw.get("sector", "SME"),
        kw.get("rating", 3),
        converted,
        revenue,
        0,
        0,
    )
