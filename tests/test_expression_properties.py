"""Column expressions against plain-Python statements of the same rules, on generated input."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.functions.expressions import (
    channel_label,
    money_compact,
    money_full,
    parse_event_time,
    round1_exact,
    round1_scaled,
    service_label,
)

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?")


def python_parse(text: str):
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


@st.composite
def timestamp_text(draw):
    parts = [
        f"{draw(st.integers(1900, 2100)):04d}",
        "-",
        f"{draw(st.integers(0, 13)):02d}",
        "-",
        f"{draw(st.integers(0, 32)):02d}",
        draw(st.sampled_from(["T", "T", "T", " "])),
        f"{draw(st.integers(0, 25)):02d}",
        ":",
        f"{draw(st.integers(0, 61)):02d}",
        ":",
        f"{draw(st.integers(0, 61)):02d}",
    ]
    digits = draw(st.integers(0, 7))
    if digits:
        parts.append("." + "".join(draw(st.lists(st.sampled_from("0123456789"), min_size=digits, max_size=digits))))
    text = "".join(parts)
    return draw(st.sampled_from(["", " ", "x"])) + text + draw(st.sampled_from(["", "", " ", "Z", "\n"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(timestamp_text(), min_size=50, max_size=200))
def test_parse_event_time_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_event_time("t").alias("ts")).collect()]
    assert got == [python_parse(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-10**12, 10**12), min_size=20, max_size=100))
def test_money_text_matches_python_formatting(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "a bigint")
    rows = df.select(money_full("a").alias("f"), money_compact("a").alias("c")).collect()
    assert [r.f for r in rows] == [f"${a:,.0f}" for a in amounts]
    assert [r.c for r in rows] == [f"${a / 1000:.1f}k" if a >= 1000 else f"${a:.0f}" for a in amounts]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.integers(-100000, 100000).map(lambda i: i / 100),
            st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
        ),
        min_size=20,
        max_size=200,
    )
)
def test_rounding_matches_python_and_scaled_rint(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(round1_exact("x").alias("e"), round1_scaled("x").alias("s")).collect()
    assert [r.e for r in rows] == [round(v, 1) + 0.0 for v in values]
    assert [r.s for r in rows] == [round(v * 10) / 10 for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ_ /.-php", max_size=20), min_size=10, max_size=60))
def test_labels_match_python_rules(spark, texts):
    def cap(s: str) -> str:
        return " ".join(w[:1].upper() + w[1:] for w in s.lower().split(" "))

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(service_label("t").alias("s"), channel_label("t").alias("c")).collect()
    assert [r.s for r in rows] == [cap(t.replace("/", "").replace(".php", "")) for t in texts]
    assert [r.c for r in rows] == [cap(t.replace("_", " ")) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1e5, 1e5, allow_nan=False, allow_infinity=False), min_size=20, max_size=100))
def test_metric_labels_match_python_formatting(spark, values):
    from leadlens.functions.expressions import cost_text, delta_text, percent_text

    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(
        percent_text("x", 0).alias("p0"),
        percent_text("x").alias("p1"),
        percent_text("x", signed=True).alias("ps"),
        cost_text("x").alias("c"),
        delta_text("x").alias("d"),
    ).collect()
    assert [r.p0 for r in rows] == [f"{v:.0f}%" for v in values]
    assert [r.p1 for r in rows] == [f"{v:.1f}%" for v in values]
    assert [r.ps for r in rows] == [f"{v:+.1f}%" for v in values]
    assert [r.c for r in rows] == [f"${v:.0f}" for v in values]
    assert [r.d for r in rows] == [f"{'▲' if v >= 0 else '▼'} {abs(v):.1f}%" for v in values]
