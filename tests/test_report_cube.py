"""Every row of the report cube equals the single queries run with its choice as their filters."""

from __future__ import annotations

import os

import pytest

from leadlens import jobs
from leadlens.params import SliceParams


@pytest.mark.parametrize("start", ["2026-01-01", "2000-01-01"])
def test_rows_equal_the_single_queries(spark, data_dir, start):
    tables = os.path.join(data_dir, "odd")
    params = SliceParams(start, "2026-03-31")
    rows = {(r.country, r.service): r for r in jobs.report_cube(spark, tables, params).collect()}
    countries, services = sorted({c for c, _ in rows if c}), sorted({s for _, s in rows if s})
    assert len(countries) > 5 and len(services) > 5
    for country, service in [(None, None), (countries[2], None), (None, services[1]), (countries[0], services[3])]:
        choice = SliceParams(start, "2026-03-31", country=country, service_label=service)
        row = rows.get((country, service))
        kpi = jobs.kpi_summary(spark, tables, choice).first()
        if row is None:
            assert kpi.leads == 0
            continue
        change = jobs.period_comparison(spark, tables, choice).first()
        want = kpi.asDict() | {"revenue_change_pct": change.revenue_change_pct, "contracts_change_pct": change.contracts_change_pct}
        want["net_roi"] = jobs.net_roi(spark, tables, choice).first().net_roi
        assert {k: row[k] for k in want} == pytest.approx(want)


def test_no_rows_in_the_range(spark, data_dir):
    for start, end in [("1990-01-01", "1990-01-31"), ("2026-02-01", "2026-01-01")]:
        rows = jobs.report_cube(spark, os.path.join(data_dir, "sf0.001"), SliceParams(start, end)).collect()
        assert [(r.country, r.service, r.leads, r.revenue) for r in rows] == [(None, None, 0, 0)]


def test_a_report_takes_a_service_label(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    by_label = jobs.sales_report(spark, tables, SliceParams(service_label="Threatwatch")).first()
    path = jobs.resolve_service_label(spark, tables, "Threatwatch").first().path
    assert by_label == jobs.sales_report(spark, tables, SliceParams(service=path)).first()
    with pytest.raises(ValueError, match="no service"):
        jobs.kpi_summary(spark, tables, SliceParams(service_label="No such page"))
