"""Hard negatives for contrastive training.

An anchor's positives are the rows of its own label that score highest with it. A hard negative is a
row of another label that scores a little below a positive. Pairs are scored in blocks, and each block
passes on only what can still win. A secondary sort then brings every anchor's pairs in order of
score to a streaming reader, which opens a window at each positive and fills it with negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.tables import written

BLOCK_VALUES = 1 << 23  # vector components in one block: 64 MB as doubles
SCORES_AT_ONCE = 1 << 22
PAIR = "anchor_id bigint, score bigint, id bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _whole_numbers(column: pa.ChunkedArray, scale: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) of the vectors of each length, every component x as floor(scale * x).

    Vectors whose products could leave the exact range of doubles come apart, as Python integers.
    """
    column = column.combine_chunks()
    ends, flat = column.offsets.to_numpy(), np.floor(column.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    kinds: dict[tuple[int, bool], list[int]] = {}
    for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        wide = b > a and np.abs(flat[a:b]).max() * np.sqrt(b - a) >= 1 << 26
        kinds.setdefault((int(b - a), bool(wide)), []).append(k)
    out = []
    for (length, wide), at in kinds.items():
        matrix = flat[ends[at][:, None] + np.arange(length)]
        out.append((np.array(at), np.array([[int(v) for v in row] for row in matrix], object).reshape(matrix.shape) if wide else matrix))
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``; a shorter vector counts as filled up with zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if a.dtype != object and b.dtype != object:
        return (a @ b.T).astype(np.int64)
    whole = [m if m.dtype == object else m.astype(np.int64).astype(object) for m in (a, b)]
    limit = np.iinfo(np.int64).max
    return np.clip(whole[0] @ whole[1].T, -limit, limit).astype(np.int64) if width else np.zeros((len(a), len(b)), np.int64)


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal scores, the first."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _tile(anchors: pa.Table, rows: pa.Table, scale: int, choose: Callable) -> pa.Table:
    """The pairs that ``choose`` takes for each anchor of one block from the rows of another."""
    rows = rows.sort_by("vec_id")
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    vectors = _whole_numbers(rows.column("embedding"), scale)
    found = []
    for places, matrix in _whole_numbers(anchors.column("embedding"), scale):
        step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
        for start in range(0, len(places), step):
            part = matrix[start : start + step]
            scores = np.empty((len(part), len(ids)), np.int64)
            for at, others in vectors:
                scores[:, at] = _products(part, others)
            for place, row in zip(places[start : start + step].tolist(), scores):
                anchor = {name: anchors.column(name)[place].as_py() for name in anchors.column_names if name != "embedding"}
                at = choose(anchor, row, ids, labels)
                found.append((np.full(len(at), anchor["vec_id"]), row[at], ids[at]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("anchor_id", "score", "id"), columns)))


def _windows_filled(batches: Iterator[pa.RecordBatch], negatives: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """The first negatives in every positive's window, from pairs sorted by anchor and falling score."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for key, score, is_negative, i in zip(*(c.to_pylist() for c in batch.columns)):
            if key != anchor:
                anchor, windows = key, []
            if not is_negative:
                windows.append([i, score, 0])
                continue
            for window in windows:
                positive, top, rank = window
                if rank < negatives and low * top <= 100 * score <= high * top:
                    window[2] = rank + 1
                    out.append((key, positive, rank + 1, i, top, score))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*out)) or [()] * 6
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """Up to ``negatives`` hard negatives for every anchor and each of its first ``positives`` positives.

    ``anchors`` is the SQL condition on vec_id that an anchor meets. A pair's score is the inner product
    of the two vectors, with every component x taken as floor(scale * x). Higher scores come first, and
    smaller ids among equal ones. A negative of a positive with score p scores from ``low`` to ``high``
    percent of p. One row per negative: anchor_id, positive_id, rank, negative_id and both scores.

    Rows without vec_id, label or vector take no part, nor do those with null or non-finite components.
    A repeated row is one more candidate, but never a partner of an anchor with its own vec_id; of
    several anchors with one vec_id the least counts. Vectors of different lengths are compared as if
    the shorter ended in zeros, and scores beyond 64 bits take the largest value. Only vec_id,
    embedding and label are used. The work grows with anchors times rows.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.col("label").cast("bigint").alias("label"))
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = written(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite), "vectors")
    chosen = rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    chosen = written(chosen.select("vec_id", "row.*"), "anchors")

    def blocks(df: DataFrame) -> int:
        values = df.agg(F.sum(F.size("embedding") + 1)).first()[0] or 0
        return values // BLOCK_VALUES + 1

    across, down = blocks(rows), blocks(chosen)

    def tiles(df: DataFrame, own: str, n: int, other: str, m: int):
        placed = df.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n)), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))})
        return placed.groupBy(F.col("across").cast("int"), F.col("down").cast("int"))

    def scored(df: DataFrame, choose: Callable) -> DataFrame:
        pairs = tiles(df, "down", down, "across", across).cogroup(tiles(rows, "across", across, "down", down))
        return pairs.applyInArrow(lambda a, b: _tile(a, b, scale, choose), PAIR)

    def same_label(anchor, scores, ids, labels):
        at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        return at[_highest(scores[at], positives)]

    def in_windows(anchor, scores, ids, labels):
        others = np.flatnonzero((labels != anchor["label"]) & (ids != anchor["vec_id"]))
        scores, taken = scores[others], []
        for top in set(anchor["tops"]):
            at = np.flatnonzero((scores >= -(-low * top // 100)) & (scores <= high * top // 100))
            taken.append(at[_highest(scores[at], negatives)])
        return others[np.unique(np.concatenate(taken))]

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = scored(chosen, same_label).withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    best = written(best, "positives")
    tops = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("tops"))
    pairs = best.select("anchor_id", "score", F.lit(False).alias("is_negative"), "id").union(
        scored(chosen.join(tops, "vec_id"), in_windows).select("anchor_id", "score", F.lit(True), "id")
    )
    # The key of the secondary sort is (anchor, falling score, id); a positive opens its window before negatives of its score.
    pairs = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id")
    return pairs.mapInArrow(lambda batches: _windows_filled(batches, negatives, low, high), RESULT)
