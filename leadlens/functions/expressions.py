"""Column expressions shared by the operators.

Everything here but ``normal_form`` builds native Spark ``Column`` expressions, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An ISO-8601 local date-time: YYYY-MM-DDTHH:MM:SS with an optional fraction of
# one to six digits and nothing around it (\z: no trailing line break either).
ISO_LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock date or time.

    Built from ISO text, so neither the session time zone nor the driver's
    local zone nor calendar rebasing of early dates can shift it.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    text = f"{value.year:04d}-{value.month:02d}-{value.day:02d} {value:%H:%M:%S}.{value.microsecond:06d}"
    return F.lit(text).cast("timestamp_ntz")


def month_key(day: dt.date) -> str:
    """The ``YYYY-MM`` text of a date's month, with a four-digit year."""
    return f"{day.year:04d}-{day.month:02d}"


def parse_event_time(text: str | Column) -> Column:
    """Read ISO local date-time text as ``timestamp_ntz``; anything else is null.

    The layout is checked first, so surrounding blanks, other layouts and epoch
    numbers are rejected; ``try_cast`` then rejects impossible dates and times
    such as 2025-02-30 or hour 25.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_LOCAL_DATETIME), t.try_cast("timestamp_ntz"))


def iso_text(ts: str | Column) -> Column:
    """ISO text of a zone-less timestamp: seconds, plus ``.ffffff`` when the fraction is non-zero.

    The text comes from the value itself. Date formatting would go through the session time zone
    and move times that the zone skips in spring.
    """
    text = F.replace(_col(ts).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def month_of(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``YYYY-MM``."""
    return F.substring(_col(ts).cast("string"), 1, 7)


def service_label(path: str | Column) -> Column:
    """Readable label of a service path: drop every '/', then every literal '.php', then capitalise.

    ``initcap`` upper-cases the first character and each one after a space and
    lower-cases the rest, so '/contact-us.php' becomes 'Contact-us'.
    """
    p = _col(path)
    return F.initcap(F.replace(F.replace(p, F.lit("/"), F.lit("")), F.lit(".php"), F.lit("")))


def channel_label(source: str | Column) -> Column:
    """Display label of a marketing channel: '_' becomes a space, then capitalise ('search_ads' → 'Search Ads')."""
    return F.initcap(F.translate(_col(source), "_", " "))


def pct_change(current: str | Column, base: str | Column) -> Column:
    """(current - base) / base * 100 in doubles, and 0 when the base is 0 or null."""
    c, b = _col(current).cast("double"), _col(base).cast("double")
    return F.when(b != 0, (c - b) / b * 100.0).otherwise(F.lit(0.0))


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """num / den * scale in doubles, and 0 when the denominator is 0 or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    value = n / d if scale == 1.0 else n / d * scale
    return F.when(d != 0, value).otherwise(F.lit(0.0))


def direction(change: str | Column) -> Column:
    """'up' when a change is at least 0, else 'down'."""
    return F.when(_col(change) >= 0, F.lit("up")).otherwise(F.lit("down"))


def format_pattern(x: str | Column, pattern: str) -> Column:
    """Format a number with a ``java.text.DecimalFormat`` pattern such as '0.0' (HALF_EVEN, exact binary value)."""
    return F.call_function("format_number", _col(x), F.lit(pattern))


def one_decimal(x: str | Column) -> Column:
    """Text of a number with exactly one decimal and no grouping: '12.3', '-100.0'."""
    return format_pattern(x, "0.0")


def round1_exact(x: str | Column) -> Column:
    """Round a double to one decimal as its exact binary value rounds, halves to even.

    ``format_number`` formats through ``java.text.DecimalFormat`` with
    HALF_EVEN on the exact binary value, so 1.15 (stored just below) gives 1.1.
    """
    return one_decimal(x).cast("double")


def round1_scaled(x: str | Column) -> Column:
    """Scale by ten, round to the nearest integer with halves to even, unscale (1.15 → 1.2)."""
    return F.rint(_col(x) * 10.0) / 10.0


def money_full(amount: str | Column) -> Column:
    """'$' and the whole amount with thousands separators: '$14,400', '$0', '$-1,500'."""
    return F.concat(F.lit("$"), F.format_number(_col(amount), 0))


def money_compact(amount: str | Column) -> Column:
    """'$14.4k' from 1000 up (one decimal, exact-binary half-even), else '$800'; negatives are never compacted."""
    a = _col(amount)
    thousands = one_decimal(a.cast("double") / 1000.0)
    whole = format_pattern(a, "0")
    return F.when(a >= 1000, F.concat(F.lit("$"), thousands, F.lit("k"))).otherwise(
        F.concat(F.lit("$"), whole)
    )


def percent_text(x: str | Column, decimals: int = 1, signed: bool = False) -> Column:
    """A percentage as text: '12%', '12.3%', or with ``signed`` '+12.3%' and '-5.8%'."""
    digits = "0" if decimals == 0 else "0." + "0" * decimals
    pattern = f"+{digits};-{digits}" if signed else digits
    return F.concat(format_pattern(x, pattern), F.lit("%"))


def count_text(x: str | Column) -> Column:
    """A count with thousands separators: '1,234'."""
    return F.format_number(_col(x), 0)


def cost_text(x: str | Column) -> Column:
    """A cost in whole currency units without separators: '$4750'."""
    return F.concat(F.lit("$"), format_pattern(x, "0"))


def delta_text(change: str | Column) -> Column:
    """A change with its arrow and size: '▲ 67.4%' when at least 0, else '▼ 5.8%'."""
    c = _col(change)
    arrow = F.when(c >= 0, F.lit("\u25b2")).otherwise(F.lit("\u25bc"))
    return F.concat(arrow, F.lit(" "), percent_text(F.abs(c)))


def first_octets(ip: str | Column) -> Column:
    """The first two dot-separated fields of an address joined by '.': '10.21' for '10.21.7.7'."""
    return F.substring_index(_col(ip), ".", 2)


def normal_form(text: str | Column) -> Column:
    """Text in composed Unicode form (NFC), without surrounding white space, in lower case.

    Spark has no Unicode normaliser, so this runs in vectorised Python: apply it to distinct values, not to log rows.
    """

    def normalise(values):
        import unicodedata

        return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())

    return F.pandas_udf(normalise, T.StringType())(_col(text))
