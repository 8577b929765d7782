"""Revenue growth from the first to the second half of each country's rows.

The halves are split by row count in (ts, seq) order: the first half holds
floor(n/2) rows, so an odd row goes to the second half. A plain window over a
country's rows would put the whole country, possibly a third of the log, into
one task. Instead the split point is found step by step: by day, by second, by
exact time and block of arrivals, and by arrival. Each step counts the rows of
the part that holds the split, and writes that part's finer bounds as a small table. The
planner sees its size and broadcasts it, so log rows are counted where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import round1_scaled
from leadlens.operators.measures import sum0
from leadlens.params import Gates
from leadlens.schema import MONTH_PARTITION
from leadlens.sources.storage import stored

ARRIVALS_PER_BLOCK = 1 << 16


def half_split(rows: DataFrame, key: str = "country", min_rows: int = 4, gate_rows: int = 0) -> DataFrame:
    """Per non-null key with at least ``min_rows`` rows: n, total revenue and first-half revenue ``a``.

    With ``gate_rows``, the result is empty unless the input has at least that
    many rows, null keys included. Tables with the bounds are written under the work folder.
    """
    carry = [MONTH_PARTITION] if MONTH_PARTITION in rows.columns else []
    block = F.floor(F.col("seq") / ARRIVALS_PER_BLOCK)
    # Each step's parts lie inside the parts of the step before it.
    steps = [F.to_date("ts"), F.substring(F.col("ts").cast("string"), 1, 19), F.struct("ts", block.alias("block")), F.col("seq")]
    counters = (F.count(F.lit(1)).alias("cnt"), sum0("revenue").alias("rev"))

    per_day = rows.groupBy(key, steps[0].alias("part"), *carry).agg(*counters)
    # Over one row per key and day.
    whole = Window.partitionBy(key)
    per_day = per_day.withColumn("_slice_rows", F.sum("cnt").over(Window.partitionBy())).where(F.col("_slice_rows") >= gate_rows)
    counts = per_day.where(F.col(key).isNotNull()).withColumns({"n": F.sum("cnt").over(whole), "total": F.sum("rev").over(whole)})
    counts = counts.withColumns({"need": F.floor(F.col("n") / 2), "a": F.lit(0).cast("bigint")}).drop("_slice_rows")
    upto = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    for step, finer in zip(steps, [*steps[1:], None]):
        running = counts.withColumns({"before": F.sum("cnt").over(upto) - F.col("cnt"), "earned": F.sum("rev").over(upto) - F.col("rev")})
        holds_split = (F.col("n") >= min_rows) & (F.col("before") < F.col("need")) & (F.col("need") <= F.col("before") + F.col("cnt"))
        cut = running.where(holds_split).select(
            key, "part", *carry, "n", "total", "rev", (F.col("need") - F.col("before")).alias("need"), (F.col("a") + F.col("earned")).alias("a")
        )
        cut = stored(cut, "growth-split").where(F.col("n") >= min_rows)
        if finer is None:
            # The last part is one row, which belongs to the first half.
            return cut.select(key, "n", "total", (F.col("a") + F.col("rev")).cast("bigint").alias("a"))
        inside = rows.withColumn("part", step).join(cut.drop("rev"), [key, "part", *carry])
        counts = inside.groupBy(key, finer.alias("part"), *carry, "n", "total", "need", "a").agg(*counters)


def growth_rates(slice_rows: DataFrame, gates: Gates = Gates(), min_rows: int = 4) -> DataFrame:
    """growth_rate per country with n >= 4 and a > 0, for a slice of at least ``gates.min_rows`` rows."""
    split = half_split(slice_rows, "country", min_rows, gate_rows=gates.min_rows).where(F.col("a") > 0)
    a = F.col("a").cast("double")
    b = (F.col("total") - F.col("a")).cast("double")
    return split.select("country", round1_scaled((b - a) / a * 100.0).alias("growth_rate"))


def growth_by_country(slice_rows: DataFrame, k: int = 8, gates: Gates = Gates()) -> DataFrame:
    """The k largest growth rates; ties go to the lesser country."""
    return growth_rates(slice_rows, gates).orderBy(F.desc("growth_rate"), F.asc("country")).limit(k)
