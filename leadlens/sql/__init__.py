"""Reference SQL of the batch jobs, as DuckDB queries over the raw input tables.

Each ``<job>.sql`` states, in plain SQL over tables registered under their own
names (``request_log``, ``service_prices``, ...), what the job of that name
returns for the default report parameters. The shared definitions of the
conformed log and the report periods are prepended from ``common.sql``.
They serve as an independent statement of each result in the tests.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from leadlens.params import SliceParams


def _common(params: SliceParams) -> str:
    prev = params.previous()
    text = resources.files(__package__).joinpath("common.sql").read_text()
    day = dt.timedelta(days=1)
    return text.format(
        cur_lo=params.start.isoformat(),
        cur_hi=(params.end + day).isoformat(),
        prev_lo=prev.start.isoformat(),
        prev_hi=(prev.end + day).isoformat(),
    ).strip()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "common.sql")


def reference_sql(name: str, params: SliceParams = SliceParams()) -> str:
    """The complete DuckDB query of one job, with the shared definitions in front."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text().strip()
    common = _common(params)
    if body[:4].upper() == "WITH":
        return f"WITH {common},\n{body[4:].lstrip()}"
    return f"WITH {common}\n{body}"
