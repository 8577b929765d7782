"""Log repair: every kind of repair, its quarantine, and that a second repair changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leadlens import jobs
from leadlens.schema import RAW_LOG_SCHEMA, REQUEST_LOG
from tests import golden
from tests.golden import row


def tables_with(spark, folder, rows) -> str:
    """A tables folder whose log holds the given rows, with made-up dimension tables."""
    spark.createDataFrame(rows, RAW_LOG_SCHEMA).write.parquet(f"{folder}/{REQUEST_LOG}.parquet")
    spark.createDataFrame([("10.1", "Réunion"), ("10.2", "Guinea-Bissau")], "prefix string, country string").write.parquet(f"{folder}/ip_prefixes.parquet")
    spark.createDataFrame([("search_ads", 5), ("Search_Ads", 5)], "marketing_source string, spend bigint").write.parquet(f"{folder}/channel_spend.parquet")
    golden.prices(spark).write.parquet(f"{folder}/service_prices.parquet")
    return str(folder)


def test_repairs_and_quarantine(spark, tmp_path):
    day = "2026-01-05T10:00:00"
    price = golden.prices(spark).where("price > 0").first()
    base = {"ip": "10.1.0.1", "source": "direct", "request": price.request}
    rows = [
        row(1, day, "  réUNION\t", **base),
        row(2, day, "Guinea_Bissau", **base),
        row(3, day, None, **base),
        row(4, day, None, **(base | {"ip": "99.1.0.1"})),
        row(5, day, "Réunion", **(base | {"source": "search-ADS "})),
        row(6, day, "Réunion", revenue=None, converted=1, **base),
        row(7, day, "Réunion", revenue=None, converted=1, **(base | {"request": "/unlisted.php"})),
        row(8, "n/a", "RÉUNION", revenue=None, **base),
        row(8, "n/a", "RÉUNION", revenue=None, **base),
    ]
    tables = tables_with(spark, tmp_path / "in", rows)
    repaired = jobs.repair_log(spark, tables)
    got = {r.seq: (r.country, r.marketing_source, r.revenue, r.repaired) for r in repaired.collect()}
    assert got == {
        1: ("Réunion", "direct", 0, True),
        2: ("Guinea_Bissau", "direct", 0, False),
        3: ("Réunion", "direct", 0, True),
        4: (None, "direct", 0, False),
        5: ("Réunion", "Search_Ads", 0, True),
        6: ("Réunion", "direct", price.price, True),
        7: ("Réunion", "direct", 0, True),
    }
    log_path = repaired.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
    quarantined = spark.read.parquet(f"{log_path}/quarantine").collect()
    assert [tuple(r) for r in quarantined] == [rows[-1]]

    again = repaired.withColumn("timestamp", F.replace(F.col("ts").cast("string"), F.lit(" "), F.lit("T"))).select(*RAW_LOG_SCHEMA.fieldNames())
    second = jobs.repair_log(spark, tables_with(spark, tmp_path / "again", [tuple(r) for r in again.collect()]))
    assert second.where("repaired").count() == 0
    assert second.drop("repaired").exceptAll(repaired.drop("repaired")).count() == 0


def parts(spark, tables) -> list[str]:
    files = jobs.conform_log(spark, tables).inputFiles()
    return sorted({f.split("/part=")[1].split("/")[0] for f in files})


def test_sessions_share_the_conformed_log(spark, tmp_path):
    from leadlens.sources import tables as module

    def new_session():
        # What a new process starts with; the work folder stays.
        module._written.clear()

    rows = [row(i, "2026-01-05T10:00:00") for i in range(6)]
    tables = tables_with(spark, tmp_path, rows[:4])
    oldest = next((tmp_path / f"{REQUEST_LOG}.parquet").glob("*.parquet"))
    first = parts(spark, tables)
    new_session()
    assert parts(spark, tables) == first and len(first) == 1
    # A new file brings one more delivery of a known record and two new ones.
    spark.createDataFrame(rows[3:], RAW_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/{REQUEST_LOG}.parquet")
    second = parts(spark, tables)
    assert set(first) < set(second) and len(second) == 2
    assert sorted(r.seq for r in jobs.conform_log(spark, tables).collect()) == list(range(6))
    audit = {r.rule: r.violations for r in jobs.audit_log(spark, tables).collect()}
    assert audit["repeated_delivery"] == 1
    new_session()
    assert parts(spark, tables) == second
    # A log without one of its first files is written anew: no stored version fits the rest.
    os.remove(oldest)
    assert not set(parts(spark, tables)) & set(second)
