"""What keeps long logs within bounds."""

from __future__ import annotations

import gzip
import json

import pytest

from leadlens import jobs
from leadlens.operators.conform import typed_deliveries
from leadlens.schema import REQUEST_LOG
from leadlens.sources import export, tables
from tests import golden
from tests.test_plans import formatted


def test_the_log_is_written_with_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_RANGE", 4)
    raw = golden.raw_log(spark, golden.raw_rows())
    ranges = tables.time_ranges(typed_deliveries(raw.union(raw)), 2 * raw.count())
    text = formatted(ranges)
    assert text.count("Arguments: rangepartitioning(") == 1
    assert "hashpartitioning(" not in text
    assert ranges.rdd.getNumPartitions() > 3
    assert sorted(r.seq for r in ranges.collect()) == sorted(r.seq for r in golden.log(spark).collect())


def copy_dimensions(spark, data_dir, folder):
    for table in tables.DIMENSION_SCHEMAS:
        tables.read_table(spark, f"{data_dir}/sf0.001", table).write.parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("name", ["service_funnel", "repair_log", "advertising_report", "revenue_by_service"])
def test_more_rows_are_read_by_more_tasks(spark, data_dir, tmp_path, monkeypatch, name):
    copy_dimensions(spark, data_dir, tmp_path)
    golden.raw_log(spark, golden.raw_rows() * 10).repartition(40).write.parquet(f"{tmp_path}/{REQUEST_LOG}.parquet")
    files = len(list((tmp_path / f"{REQUEST_LOG}.parquet").glob("*.parquet")))
    readers = lambda: tables.raw_log(spark, str(tmp_path)).rdd.getNumPartitions()
    usual, write, seen = readers(), tables.write_conformed, []
    monkeypatch.setattr(tables, "ROWS_PER_READER", 1)
    monkeypatch.setattr(tables, "write_conformed", lambda *a: (seen.append(readers()), write(*a)))
    getattr(jobs, name)(spark, str(tmp_path)).collect()
    assert seen == [files]
    assert readers() == usual < files


@pytest.mark.parametrize("name", ["service_funnel", "repair_log", "advertising_report", "revenue_by_service"])
def test_copies_in_many_ranges_change_nothing(spark, data_dir, tmp_path, monkeypatch, name):
    # Every record comes twice, in files of their own.
    folder = f"{data_dir}/sf0.001"
    copy_dimensions(spark, data_dir, tmp_path)
    log = tables.raw_log(spark, folder)
    log.union(log).write.parquet(f"{tmp_path}/{REQUEST_LOG}.parquet")
    want = getattr(jobs, name)(spark, folder)
    monkeypatch.setattr(tables, "ROWS_PER_RANGE", 500)
    got = getattr(jobs, name)(spark, str(tmp_path))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_csv_files_do_not_grow_with_the_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "RECORDS_PER_FILE", 4)
    rows = golden.log(spark).select("seq", "country").coalesce(1)
    export.write_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 4
    back = export.read_csv_export(spark, str(tmp_path / "csv"), "seq bigint, country string")
    assert sorted(back.collect(), key=lambda r: r.seq) == sorted(rows.collect(), key=lambda r: r.seq)


def test_compressed_json_files_are_short_and_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "RECORDS_PER_FILE", 4)
    log = golden.log(spark)
    export.export_log_json(log, str(tmp_path / "json"), "gzip")
    lines = [gzip.open(f, "rt").readlines() for f in sorted((tmp_path / "json").glob("*.json.gz"))]
    assert max(map(len, lines)) <= 4
    assert [json.loads(line)["seq"] for file in lines for line in file] == list(range(1, 14))
    assert export.read_json_export(spark, str(tmp_path / "json")).count() == 13
