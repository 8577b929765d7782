"""Revenue drivers, time to contract, restated revenue and the shareable log: worked cases and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from leadlens.operators.measures import rollup
from leadlens.operators.shareable import SHARED_SCHEMA, shareable_log
from leadlens.operators.visits import time_to_contract
from leadlens.params import SliceParams
from leadlens.plans.revenue_drivers import revenue_drivers
from leadlens.sources.export import read_csv_export, write_csv
from tests import golden

MARCH = SliceParams(dt.date(2026, 3, 1), dt.date(2026, 3, 31))


def test_drivers_split_the_change_into_more_and_better_leads(spark):
    # Made-up leads: Peru has twice the leads at half the revenue each; the leads without a country are all new.
    rows = [golden.row(1, "2026-02-10T10:00:00", "Peru", 600, 1)]
    rows += [golden.row(2 + k, "2026-03-10T10:00:00", "Peru", 300, 1) for k in range(2)]
    rows += [golden.row(9, "2026-03-11T10:00:00", None, 50)]
    got = {(r.dimensions, r.country): r for r in revenue_drivers(rollup(golden.log(spark, rows)), MARCH).collect()}
    peru, new, total = got["country", "Peru"], got["country", None], got["", None]
    assert (peru.leads, peru.prev_leads, peru.leads_effect, peru.value_effect) == (2, 1, 600.0, -600.0)
    assert (new.leads, new.prev_leads, new.leads_effect, new.value_effect) == (1, 0, 50.0, 0.0)
    assert (total.leads, total.contracts, total.revenue, total.prev_revenue) == (3, 2, 650, 600)
    assert len({d for d, _ in got}) == 16


def test_drivers_without_an_earlier_period(spark):
    alone = revenue_drivers(rollup(golden.log(spark, [golden.row(1, "2026-03-10T10:00:00", "Peru", 70)])), MARCH)
    assert {(r.prev_leads, r.prev_revenue, r.leads_effect, r.value_effect) for r in alone.collect()} == {(1, 70, 0.0, 0.0)}
    nothing = revenue_drivers(rollup(golden.log(spark, [])), MARCH).collect()
    assert [(r.dimensions, r.leads, r.prev_revenue, r.leads_effect) for r in nothing] == [("", 0, 0, 0.0)]


def test_time_to_contract_counts_those_who_may_still_sign(spark):
    # Made-up visitors: a signs after 2 days, b after 5, c is seen for 3 days only, d signs at once through another channel.
    visit = lambda seq, ts, ip, source, converted=0: golden.row(seq, ts, ip=ip, source=source, converted=converted)
    rows = [
        visit(1, "2026-01-01T12:00:00", "a", "x"), visit(2, "2026-01-04T11:59:59", "a", "y", 1), visit(3, "2026-01-09T00:00:00", "a", "y", 1),
        visit(4, "2026-01-01T00:00:00", "b", "x"), visit(5, "2026-01-06T00:00:00", "b", "x", 1),
        visit(6, "2026-01-07T00:00:00", "c", "x"), visit(8, "2026-01-02T00:00:00", "d", "z", 1), visit(7, "2026-01-02T00:00:00", "d", "y"),
        visit(9, "2026-01-02T00:00:00", "e", None, 1), visit(10, "2026-01-10T00:00:00", "f", "x", 1), visit(11, "none", "g", "x", 1),
    ]
    got = [tuple(r) for r in time_to_contract(golden.log(spark, rows), dt.datetime(2026, 1, 10)).orderBy("marketing_source", "day").collect()]
    assert got == [("x", 2, 3, 1, pytest.approx(1 / 3)), ("x", 5, 1, 1, 1.0), ("y", 0, 1, 1, 1.0)]


def test_shared_visitors_are_never_few(spark, tmp_path):
    pick = random.Random(3)
    rows = [
        golden.row(k, f"2026-0{pick.choice([1, 1, 1, 2])}-10T10:00:00", pick.choice(["A", "A", "A", "B", "C", None]), k, ip=f"10.0.0.{pick.randrange(60)}",
                   sector=pick.choice(["s", "s", "t", "", None]), source=pick.choice(["x", "", None]))
        for k in range(220)
    ] + [golden.row(900, "2026-05-01T10:00:00"), golden.row(901, "2026-01-01T10:00:00", ip=None), golden.row(902, "n/a")]
    log = golden.log(spark, rows)
    write_csv(shareable_log(log, "made-up secret", lambda groups: groups.checkpoint(), k=12), str(tmp_path / "csv"))
    got = read_csv_export(spark, str(tmp_path / "csv"), SHARED_SCHEMA).collect()

    want = [[r.ts.strftime("%Y-%m"), r.country, r.industry_sector, r.ip_address, r.revenue, r.marketing_source] for r in log.collect() if r.ts and r.ip_address]
    for merged in ([2], [1, 2], None):
        groups = defaultdict(set)
        for row in want:
            groups[tuple(row[:3])].add(row[3])
        small = {g for g, visitors in groups.items() if len(visitors) < 12}
        if merged is None:
            want = [row for row in want if tuple(row[:3]) not in small]
        for row in want if merged else []:
            if tuple(row[:3]) in small:
                for column in merged:
                    row[column] = "other"
    by_row = {r.revenue: r for r in got}
    assert len(got) == len(want) < 220 and {w[2] for w in want} >= {"other", "s"}
    assert all((by_row[w[4]].month, by_row[w[4]].country, by_row[w[4]].industry_sector, by_row[w[4]].marketing_source) == (*w[:3], w[5]) for w in want)
    codes = {(w[0], w[3], by_row[w[4]].visitor) for w in want}
    assert len(codes) == len({(month, ip) for month, ip, _ in codes}) == len({code for _, _, code in codes})
