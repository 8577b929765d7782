"""Report periods: the previous period is adjacent and equally long."""

from __future__ import annotations

import datetime as dt

from hypothesis import given
from hypothesis import strategies as st

from leadlens.params import SliceParams


@given(st.dates(min_value=dt.date(1000, 1, 1)), st.integers(0, 5000))
def test_previous_period_is_adjacent_and_equally_long(start, length):
    end = dt.date.fromordinal(min(dt.date.max.toordinal(), start.toordinal() + length))
    params = SliceParams(start, end)
    prev = params.previous()
    assert prev.end + dt.timedelta(days=1) == params.start
    assert prev.days == params.days


@given(st.integers(0, 30))
def test_previous_period_stops_at_the_first_date(offset):
    params = SliceParams(dt.date.min + dt.timedelta(days=offset), dt.date.min + dt.timedelta(days=offset + 40))
    prev = params.previous()
    assert prev.start == dt.date.min
    assert prev.end <= params.start


def test_text_dates_are_accepted():
    params = SliceParams("2024-02-01", "2024-03-31", country="Kenya")
    assert params.days == 60
    assert params.previous() == SliceParams("2023-12-03", "2024-01-31", country="Kenya")
