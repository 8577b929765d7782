"""Mixing the sources of a corpus to target shares by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import read, written

#: Larger means are split into equal parts, whose independent draws add up to the same distribution.
LARGEST_MEAN = 16


def _repetition_rates(docs: DataFrame, targets: dict[str, float] | None, flatten: float) -> DataFrame:
    """(mix_source, parts, steps): for each source, how its Poisson counts are drawn.

    ``steps`` is the cumulative distribution of one part.
    """
    counts = written(docs.groupBy(F.col("source").alias("mix_source")).agg(F.count("*").alias("n")), "source-counts")
    if targets is None:
        weight = F.pow("n", F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for source, share in targets.items():
            weight = F.when(F.col("mix_source") == source, float(share)).otherwise(weight)
    weighted = counts.withColumn("weight", weight)
    total = weighted.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights"))
    mean = F.coalesce(F.col("weight") / F.nullif("weights", F.lit(0.0)) * F.col("rows") / F.col("n"), F.lit(0.0))
    rates = weighted.join(total).withColumn("mean", mean)  # one row of totals
    rates = rates.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("mean") / LARGEST_MEAN)).cast("int"))
    part = F.col("mean") / F.col("parts")
    # Beyond 80 the chance of a part's count is under 1e-30 for means up to 16.
    start = F.struct(F.exp(-part).alias("chance"), F.array(F.exp(-part)).alias("steps"))
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(80)),
        start,
        lambda done, k: F.struct(
            (done["chance"] * part / k).alias("chance"),
            F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + done["chance"] * part / k)).alias("steps"),
        ),
        lambda done: done["steps"],
    )
    return written(rates.select("mix_source", "parts", steps.alias("steps")), "source-rates")


def _uniform(*seed: Column) -> Column:
    """A number in [0, 1) that depends on the seed columns only."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None, flatten: float = 0.5, seed: int = 1) -> DataFrame:
    """The documents repeated so that each source reaches its target share, in random order.

    ``targets`` maps sources to weights; sources it leaves out get none. Without it, a source of n
    documents weighs ``n ** flatten``, which tempers large sources and lifts small ones. The
    expected number of rows stays that of ``docs``. A document's count is drawn from a Poisson
    distribution whose mean is its source's target rows over its rows; the draw is fixed by
    doc_id, text and ``seed``, so a repeated task gives the same rows.

    Rows without a source form a source of their own. A null text is drawn for like any other. Repeated rows
    get the same count. The columns are those of ``docs``, whatever their names.
    """
    rates = _repetition_rates(docs, targets, flatten)
    # The input's columns travel in one column, apart from those made here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", F.xxhash64("doc_id", "text").alias("row_id"))
    rows = rows.join(rates, F.col("source").eqNullSafe(F.col("mix_source")))
    draw = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda n, k: n + F.size(F.filter("steps", lambda s: s <= _uniform(F.col("row_id"), k, F.lit(seed)))),
    )
    copies = rows.withColumn("copies", draw).where("copies > 0")
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    copies = copies.withColumn("place", F.xxhash64("row_id", "copy", F.lit(seed)))
    return copies.repartition("place").sortWithinPartitions("place").select(*(F.col("row")[c].alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with each source at a share that follows the square root of its size."""
    return mix_sources(read(spark, tables_dir, "documents"))
