"""Run parameters of the reports: the date range and the optional filters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class SliceParams:
    """Which rows a report reads.

    ``start`` and ``end`` are calendar dates of the event time, both inclusive.
    ``country`` and ``service`` (a request path) filter by exact equality when
    given; ``None`` means no filter. ``service_label`` chooses the service by the
    display label that ``filter_options`` lists; jobs look up its path in the log.
    """

    start: dt.date = dt.date(2026, 1, 1)
    end: dt.date = dt.date(2026, 3, 31)
    country: str | None = None
    service: str | None = None
    service_label: str | None = None

    def __post_init__(self) -> None:
        if self.service is not None and self.service_label is not None:
            raise ValueError("give either a service path or a service label, not both")
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))

    @property
    def days(self) -> int:
        """Length of the range in days (0 or less when start is after end)."""
        return (self.end - self.start).days + 1

    def previous(self) -> SliceParams:
        """The range of equal length just before this one, with the same filters.

        Near the first representable date the range is cut at that date, since
        no event can be earlier.
        """
        n = self.days
        earliest = dt.date.min.toordinal()
        start = dt.date.fromordinal(max(earliest, self.start.toordinal() - n))
        end = dt.date.fromordinal(max(earliest, self.start.toordinal() - 1))
        return replace(self, start=start, end=end)


@dataclass(frozen=True)
class Gates:
    """Minimum input sizes below which trend results are suppressed."""

    min_rows: int = 10
    min_days: int = 5


@dataclass(frozen=True)
class AlertThresholds:
    """Alert thresholds: conversion rate in percent, revenue as a fraction of the previous period."""

    min_conversion_pct: float = 8.0
    min_revenue_ratio: float = 0.9
    outlook_band_pct: float = 5.0
