"""Deleting runs of lines that an earlier document, or an earlier place, has already.

The text is cut into lines. A window is the fewest lines from one line on that hold ``min_words``
words, and its fingerprint is a hash of them. Winnowing keeps the smallest fingerprint of every
stretch of neighbouring windows. Equal runs keep equal fingerprints, so any repeated run of
``min_words + stretch`` words is found. Each fingerprint is matched with its first
position in the corpus, the match is extended line by line both ways, and the later run is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from leadlens.llm.tables import read, written

DOCUMENT = ["doc_id", "text_id"]


def _fingerprints(docs: DataFrame, min_words: int, stretch: int) -> DataFrame:
    """The selected windows with their fingerprint, and the lines around each, nearest first."""
    lines = docs.select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.select(*DOCUMENT, "line", F.xxhash64("content").alias("hash"), F.expr("regexp_count(content, '[^ \\\\t]+')").alias("words"))
    # A repeated row is the same document, so its lines count once.
    lines = lines.where("words > 0").repartition(*DOCUMENT).dropDuplicates([*DOCUMENT, "line"])
    document = W.partitionBy(*DOCUMENT)
    in_order = document.orderBy("line")
    lines = lines.withColumns(
        {
            "start": F.sum("words").over(in_order.rowsBetween(W.unboundedPreceding, 0)) - F.col("words"),
            "total": F.sum("words").over(document),
        }
    )
    by_start = document.orderBy("start")
    entry = F.struct("line", "hash")
    windows = lines.withColumns(
        {
            "here": F.collect_list(entry).over(by_start.rangeBetween(0, min_words - 1)),
            "left": F.reverse(F.collect_list(entry).over(by_start.rangeBetween(-stretch - min_words, -1))),
            "right": F.collect_list(entry).over(by_start.rangeBetween(min_words, 2 * min_words + stretch)),
        }
    ).where(F.col("start") + min_words <= F.col("total"))
    windows = windows.withColumn("fingerprint", F.xxhash64(F.transform("here", lambda x: x["hash"])))
    # The smallest of a stretch of windows is also the smallest of those around it within the stretch.
    before = F.min("fingerprint").over(by_start.rangeBetween(0, stretch - 1))
    chosen = windows.withColumn("least", before).withColumn("chosen", F.max("least").over(by_start.rangeBetween(-(stretch - 1), 0)))
    chosen = chosen.where("fingerprint = chosen")
    return chosen.select("fingerprint", *DOCUMENT, "line", F.element_at("here", -1)["line"].alias("last"), "left", "right")


def _equal_lines(ours: str, theirs: str) -> Column:
    """How many lines agree before the first that does not."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False)))
    stop = F.array_position(same, False)
    return F.when(stop == 0, F.size(same)).otherwise(stop - 1).cast("int")


def repeated_runs(docs: DataFrame, min_words: int = 40, stretch: int = 10) -> DataFrame:
    """(doc_id, text_id, first_line, last_line) of runs that came earlier, by doc_id and place.

    ``docs`` has doc_id, text_id (a hash of the text) and text.
    """
    marks = written(_fingerprints(docs, min_words, stretch), "line-fingerprints")
    # Most windows occur once, so the lines around them are shuffled only after a count has dropped those.
    shared = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("doc0"), F.count("*").alias("n")).where("n > 1")
    shared = written(shared.select("fingerprint", "doc0"), "shared-fingerprints")
    # Shuffled at any size, so that small tables run the plan of large ones.
    repeated = written(marks.hint("merge").join(shared, "fingerprint"), "repeated-windows")
    # Runs keep the place with the smallest doc_id; a null doc_id comes last.
    in_first = F.col("doc_id").eqNullSafe(F.col("doc0"))
    place = F.struct("text_id", "line", "left", "right")
    first = repeated.where(in_first).groupBy("fingerprint").agg(F.min(place).alias("first"))
    first = first.select("fingerprint", *(F.col(f"first.{c}").alias(f"{c}0") for c in ("text_id", "line", "left", "right")))
    later = repeated.join(written(first, "first-windows"), "fingerprint")
    later = later.where(~(in_first & F.expr("text_id = text_id0 and line = line0")))
    later = later.withColumns({"up": _equal_lines("left", "left0"), "down": _equal_lines("right", "right0")})
    top = F.when(F.col("up") > 0, F.expr("left[up - 1].line")).otherwise(F.col("line"))
    bottom = F.when(F.col("down") > 0, F.expr("right[down - 1].line")).otherwise(F.col("last"))
    return later.select(*DOCUMENT, top.alias("first_line"), bottom.alias("last_line"))


def without_repeated_lines(docs: DataFrame, min_words: int = 40, stretch: int = 10, counted: str = "lines_cut") -> DataFrame:
    """The documents without the runs of lines that came earlier, and the number of lines deleted as ``counted``.

    Every repeated run of ``min_words + stretch`` words or more goes, shorter ones of at least
    ``min_words`` may; the run with the smallest (doc_id, line) stays. n_chars, where present, is the
    new length. A document that is a copy as a whole stays with an empty text.

    Null texts stay null, with 0 lines cut. Rows with a null doc_id are later than all others.
    Repeated rows count as one document, and each of them is returned. Other columns pass through, whatever their
    names; only one named as ``counted`` gives way. Texts may have any length.
    """
    # The input's columns travel in one column, apart from those made here.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_id"))
    runs = repeated_runs(keyed.select(*DOCUMENT, "text"), min_words, stretch)
    cuts = runs.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("first_line", "last_line")).alias("cuts"))
    cuts = written(cuts.select(F.col("doc_id").alias("cut_doc"), F.col("text_id").alias("cut_text"), "cuts"), "line-cuts")
    # The texts are shuffled at any size, so that small tables run the plan of large ones.
    joined = keyed.drop("text").hint("merge").join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_doc")) & (F.col("text_id") == F.col("cut_text")), "left")
    text = F.col("row")["text"]
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda _, k: ~F.exists("cuts", lambda c: k.between(c["first_line"], c["last_line"])))
    joined = joined.withColumn("kept_lines", F.when(F.col("cuts").isNotNull(), kept))
    count = F.when(F.col("cuts").isNull(), 0).otherwise(F.size(lines) - F.size("kept_lines")).cast("bigint")
    text = F.when(F.col("cuts").isNull(), text).otherwise(F.array_join("kept_lines", "\n"))
    columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    passed = [columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != counted]
    return joined.select(*passed, count.alias(counted))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without runs of lines that an earlier document has: 40 to 50 words and more."""
    return without_repeated_lines(read(spark, tables_dir, "documents"))
