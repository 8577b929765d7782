"""Near-equal embedding vectors, found by cross-polytope hashing.

Random sign flips and fast Hadamard transforms rotate a vector; its largest coordinate then names
the nearest corner of a cross-polytope. Three such corners make a bucket. Every vector enters
the bucket of its nearest corners and, for each of the three, the bucket of the second nearest.
Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components, smallest_reached
from leadlens.llm.tables import read, written
from leadlens.llm.text_arrays import mix

TABLES = 4
CORNERS = 3
TILE_VECTORS = 256


def _rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and fast Hadamard transforms of the rows of ``x``."""
    rows, width = x.shape
    for flip in signs:
        x = x * flip
        step = 1
        while step < width:
            pairs = x.reshape(rows, -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, width)
            step *= 2
    return x


def bucket_keys(x: np.ndarray, label: int) -> np.ndarray:
    """The bucket keys of the rows of ``x``: one row of TABLES * (CORNERS + 1) numbers each."""
    length = x.shape[1]
    width = 1 << max(1, (length - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - length)))
    random = np.random.default_rng(width)
    out = []
    for table in range(TABLES):
        corners = []
        for _ in range(CORNERS):
            turned = _rotated(x, random.choice([-1.0, 1.0], (3, width)))
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            corners.append(best * 2 + (np.take_along_axis(turned, best, 1) < 0))
        for second in range(-1, CORNERS):
            key = np.full(len(x), (label & 0xFFFFFFFF) << 32 | length << 2 | table, np.uint64)
            for k, corner in enumerate(corners):
                key = mix(key + corner[:, int(k == second)].astype(np.uint64) + np.uint64(1))
            out.append(key.view(np.int64))
    return np.stack(out, 1)


def _unit_rows(column: pa.Array) -> list[np.ndarray]:
    """Unit vectors in double precision, from lists of any lengths."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ends, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    rows = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
    rows = [r / np.abs(r).max() for r in rows]  # no overflow in the squares
    return [r / np.sqrt(r @ r) for r in rows]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, first = _unit_rows(batch.column("embedding")), batch.column("first_id").to_numpy()
        kinds: dict[tuple[int, int], list[int]] = {}
        for k, label in enumerate(batch.column("label").to_pylist()):
            kinds.setdefault((label, len(rows[k])), []).append(k)
        for (label, _), at in kinds.items():
            keys = bucket_keys(np.stack([rows[k] for k in at]), label)
            owner = np.repeat(first[at], keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(owner)], ["bucket", "first_id"])


def _tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """For each vector of one tile: how many vectors it links with, and one that it is connected to.

    A pair may share several buckets; it counts in the one with the smallest key.
    """
    first, size, block = (tile.column(c).to_numpy() for c in ("first_id", "copies", "block"))
    bucket, label = tile.column("bucket")[0].as_py(), tile.column("label")[0].as_py()
    rows = _unit_rows(tile.column("embedding"))
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    x = np.stack(rows)
    a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
    if tile.column("i")[0].as_py() != tile.column("j")[0].as_py():
        a, b = a[block[a] != block[b]], b[block[a] != block[b]]
    root = smallest_reached(len(rows), a, b)
    keys = bucket_keys(x, label)
    shared = (keys[a][:, :, None] == keys[b][:, None, :]).any(2)
    here = np.where(shared, keys[a], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max) == bucket
    np.add.at(links, a[here], size[b[here]])
    np.add.at(links, b[here], size[a[here]])
    keep = (links > 0) | (root != np.arange(len(rows)))
    return pa.table({"first_id": first[keep], "links": links[keep], "reached": first[root][keep]})


def embedding_components(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and not null and their cosine, in double precision,
    is at least ``threshold``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id that links reach, and ``kept`` marks that vector.

    Equal vectors are hashed and compared once, with their number as weight. Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, as do rows with a
    null label or vec_id. A repeated row counts as one more vector. Buckets have no size limit: large ones
    are compared in tiles. Hashing can miss a pair: at a cosine of exactly 0.98 in 64 dimensions
    about 2 in 10,000. Only vec_id, embedding and label are used.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("int").alias("label"))
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = finite & F.exists("embedding", lambda v: v != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # 0.0 and -0.0 are one value; so are all representations that compare equal.
    classes = written(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors"
    )
    entries = classes.mapInArrow(_buckets, "bucket bigint, first_id bigint").distinct()
    blocks = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = written(blocks.select("bucket", F.ceil(F.col("n") / TILE_VECTORS).cast("int").alias("blocks")), "buckets")
    placed = entries.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks")
    tiles = classes.join(written(placed, "placed-vectors"), "first_id").withColumn("length", F.size("embedding"))
    tiles = tiles.groupBy("bucket", "label", "length", "i", "j")
    links = written(tiles.applyInArrow(lambda t: _tile_links(t, threshold), "first_id bigint, links bigint, reached bigint"), "vector-links")
    reached = connected_components(links.select("first_id", "reached")).toDF("first_id", "component_id")
    found = classes.join(links.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left").join(reached, "first_id", "left")
    found = found.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    linked = rows.where("usable").join(written(found, "vector-components"), ["label", "embedding"])
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near-equal vectors with the same label, at a cosine of 0.98."""
    return embedding_components(read(spark, tables_dir, "embeddings"), threshold=0.98)
