"""Physical plans: filters reach the scan, months are pruned, dimensions are broadcast, no Python runs."""

from __future__ import annotations

import contextlib
import io
import json
import os
import subprocess
import sys

import pytest

from leadlens import jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def plan(df) -> str:
    """The final plan after adaptive execution has run the query."""
    df.collect()
    return formatted(df)


def test_slice_filters_reach_the_scan(spark, tables):
    text = formatted(jobs.revenue_by_country(spark, tables))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text
    assert "PartitionFilters: [isnotnull(ts_month" in text
    # Only the columns the query needs are read.
    assert "ReadSchema: struct<ts:timestamp_ntz,country:string,revenue:bigint>" in text


def test_dimension_joins_are_broadcast(spark, tables):
    for df in [
        jobs.price_requests(spark, tables),
        jobs.country_from_ip(spark, tables),
        jobs.revenue_by_service(spark, tables),
    ]:
        text = plan(df)
        assert "BroadcastHashJoin" in text
        assert "SortMergeJoin" not in text


@pytest.mark.parametrize(
    "name",
    ["kpi_summary", "growth_by_country", "forecast_summary", "roi_trend", "audit_log", "arrival_lateness"],
)
def test_no_python_in_plans(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    text = formatted(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


# Run in a session of its own, which logs its events and broadcasts only very small tables.
COUNTED_JOBS = """
import sys
from pyspark.sql import SparkSession
from leadlens import jobs
tables, folder, name = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.autoBroadcastJoinThreshold", "50k").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", folder + "/work").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.compress", "false").config("spark.eventLog.rolling.enabled", "false")
         .config("spark.eventLog.dir", "file://" + folder).getOrCreate())
jobs.conform_log(spark, tables)
spark.sparkContext.setJobGroup("counted", name)
print(getattr(jobs, name)(spark, tables).collect())
spark.stop()
"""


@pytest.mark.parametrize("name", ["last_n_records", "growth_by_country"])
def test_log_rows_are_not_shuffled(data_dir, tmp_path, name):
    tables = os.path.join(data_dir, "sf0.01")
    subprocess.run([sys.executable, "-c", COUNTED_JOBS, tables, str(tmp_path), name], check=True, timeout=300)
    events = [json.loads(line) for f in tmp_path.iterdir() if f.is_file() for line in f.read_text().splitlines()]
    counted = {
        stage
        for e in events
        if e["Event"] == "SparkListenerJobStart" and e["Properties"].get("spark.jobGroup.id") == "counted"
        for stage in e["Stage IDs"]
    }
    ends = [e for e in events if e["Event"] == "SparkListenerTaskEnd" and e["Stage ID"] in counted]
    shuffled = sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for e in ends)
    # The log has 55,000 rows, the slice 4,500; what is left are counts per day and the like.
    assert ends and shuffled < 6_000
