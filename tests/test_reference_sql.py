"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from leadlens import jobs, sql
from tests.compare import diff, duckdb_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    result = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(tables, sql.reference_sql(name))
    assert result.columns == cols
    assert diff([tuple(r) for r in result.collect()], expected) == []
