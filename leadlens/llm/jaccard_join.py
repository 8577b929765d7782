"""Documents whose sets of word n-grams overlap, found exactly.

Two sets that differ in at most D elements agree on at least one of D + 1 parts of the hash
range. So the sets are cut into parts, and only sets that share a whole part are compared. The
comparison runs in tiles of sets of similar size: hashed bitmaps first give an upper bound of the
overlap from bit counts, and the items that the sets of all pairs that pass have in common are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components, smallest_reached
from leadlens.llm.tables import read, written
from leadlens.llm.text_arrays import Words, mix, sequence_hashes, slices

TILE_SETS = 128
TILE_ITEMS = 1 << 19
BITMAP_WORDS = 32
#: Parts shared by so few sets are looked at pair by pair.
FEW_SETS = 16
SKETCH_WORDS = 32
#: So many items are counted in one matrix product.
PRODUCT_ITEMS = 1 << 13
_BAND_STARTS = [1]
while _BAND_STARTS[-1] < 1 << 40:
    _BAND_STARTS.append(max(_BAND_STARTS[-1] + 1, _BAND_STARTS[-1] * 3 // 2))
_BANDS = np.array(_BAND_STARTS)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text."""
    words = Words(texts)
    hashes = words.hashes(lower=True)
    grams = sequence_hashes(hashes, width)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            yield np.unique(grams[a : b - width + 1])
        else:
            yield sequence_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _set_id(items: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(items.tobytes()) - (1 << 63)


def _bands(n: int, threshold: Fraction) -> range:
    """The size bands in which a set of n items meets its possible partners.

    A pair meets in the band of its smaller set.
    """
    low = math.ceil(n * threshold)
    return range(int(np.searchsorted(_BANDS, low, "right")) - 1, int(np.searchsorted(_BANDS, n, "right")))


def _most_apart(n: int, largest: int, threshold: Fraction) -> int:
    """In how many items a set of n items can differ from a linked one, if the smaller of the two has
    ``largest`` items at most."""
    both = n + int(n / threshold) if n <= largest else n + largest
    return int((1 - threshold) / (1 + threshold) * both)


def _part_keys(items: np.ndarray, threshold: Fraction) -> list[np.ndarray]:
    """Keys for the fullest parts of the set, in each of its bands.

    Every part in which two sets disagree costs an item. So of any parts that are more than the items
    they can differ in, one agrees. Each set therefore gives keys only to parts of a least size
    that still leaves enough of them: unrelated sets often share small parts, rarely full ones. Of
    two linked sets, the one with the larger least size has an agreeing part that the other
    gives a key as well.
    """
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(mix(items), out=sums[1:])
    out = []
    for band in _bands(len(items), threshold):
        largest = _BAND_STARTS[band + 1] - 1
        most = _most_apart(largest, largest, threshold)
        if most:  # else only equal sets can link
            parts = most + 1 + most // 8
            cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            ends = np.concatenate(([0], np.searchsorted(items, cuts), [len(items)]))
            label = np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)
            keys, full = mix(mix(label) + sums[ends[1:]] - sums[ends[:-1]]), np.diff(ends)
            least = np.sort(full)[::-1][_most_apart(len(items), largest, threshold)]
            out.append(keys[full >= least])
    return out


def _sketch(items: np.ndarray) -> np.ndarray:
    """The parity of the number of items in each of many hash classes.

    Each item by which two sets differ changes one parity, so they differ in at least as many
    items as parities.
    """
    odd = np.bincount((items >> np.uint64(20)) & np.uint64(SKETCH_WORDS * 64 - 1), minlength=SKETCH_WORDS * 64) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n, ids, sketches = zip(*((len(s), _set_id(s), _sketch(s)) for s in _sets(batch.column("text"), width)))
        columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "sketch"])


def _keys(batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, counts = [], []
        for items in _sets(batch.column("text"), width):
            found = _part_keys(items, threshold) if len(items) else []
            keys += found
            counts.append(sum(map(len, found)))
        if keys:
            owner = np.repeat(batch.column("doc_id").to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owner)], ["key", "doc_id"])


def _in_bands(batches: Iterator[pa.RecordBatch], threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Each row once for every band in which its set meets partners."""
    for batch in batches:
        bands = [_bands(n, threshold) for n in batch.column("n_shingles").to_pylist()]
        rows = batch.take(pa.array(np.repeat(np.arange(len(bands)), [len(b) for b in bands])))
        yield rows.append_column("band", pa.array([x for b in bands for x in b], pa.int64()))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in slices(batches):
        texts = [pack((t or "").encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "packed"])


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
    for row, items in zip(out, sets):
        row[items & np.uint64(BITMAP_WORDS * 64 - 1)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def _block(rows: pa.Table, width: int) -> pa.Table:
    """The sets of one block as a single compressed value.

    Near copies have most items in common, so the value is far smaller than its sets.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    texts = pa.array([unpack(t).decode() for t in rows.column("packed").to_pylist()], pa.string())
    expected = rows.column("set_id").to_pylist()
    sets = [(k, items) for k, items in enumerate(_sets(texts, width)) if _set_id(items) == expected[k]]  # else another text of the same doc_id
    items = pa.array([s.view(np.int64) for _, s in sets], pa.list_(pa.int64()))
    block = rows.select(["doc_id", "copies"]).take(pa.array([k for k, _ in sets], pa.int64())).append_column("items", items).combine_chunks()
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(block)
    return rows.slice(0, 1).select(["near", "band", "block", "blocks"]).append_column("sets", pa.array([out.getvalue().to_pybytes()], pa.binary()))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of the sets have in common."""
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(items)
    _, column, n = np.unique(items[order], return_inverse=True, return_counts=True)
    shared = n > 1
    owner, column = owner[order][shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    out = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(shared.sum()), PRODUCT_ITEMS):
        a, b = np.searchsorted(column, [start, start + PRODUCT_ITEMS])
        has = np.zeros((len(sets), PRODUCT_ITEMS), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        out += (has @ has.T).astype(np.int64)
    return out


def _tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each set of one or two blocks: how many documents it links with, and one that it is connected to.

    A set lacks at least as many items of another as its bitmap has bits that the other's has
    not. So n minus that count bounds the overlap from above. All pairs that pass are verified. Two
    sets may share several bands; they count in the band of the smaller one.
    """
    blocks = [pa.ipc.open_stream(b).read_all() for b in tile.column("sets").to_pylist()]
    docs, copies = (np.concatenate([b.column(c).to_numpy() for b in blocks]) for c in ("doc_id", "copies"))
    side = np.repeat(np.arange(len(blocks)), [b.num_rows for b in blocks])
    within = tile.column("i")[0].as_py() == tile.column("j")[0].as_py()
    sets = [s.values.to_numpy().view(np.uint64) for b in blocks for s in b.column("items")]
    sizes, bits = np.array([len(s) for s in sets], np.int64), _bitmaps(sets)
    here = np.searchsorted(_BANDS, sizes, "right") - 1 == tile.column("band")[0].as_py()
    num, den = threshold.numerator, threshold.denominator
    passed = np.zeros((len(sets), len(sets)), bool)
    for x in range(len(sets) - 1):
        rest = np.arange(x + 1, len(sets))
        rest = rest[np.where(sizes[rest] < sizes[x], here[rest], here[x]) & ((side[rest] != side[x]) | within)]
        only_x = np.bitwise_count(bits[x] & ~bits[rest]).sum(1, dtype=np.int64)
        only_y = np.bitwise_count(~bits[x] & bits[rest]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[x] - only_x, sizes[rest] - only_y)
        passed[x, rest[den * most >= num * (sizes[x] + sizes[rest] - most)]] = True
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    if passed.any():
        some = np.flatnonzero(passed.any(0) | passed.any(1))
        both = np.zeros(passed.shape, np.int64)
        both[np.ix_(some, some)] = _overlaps([sets[k] for k in some])
        a, b = np.nonzero(passed & (den * both >= num * (sizes[:, None] + sizes - both)))
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = smallest_reached(len(sets), a, b)
    keep = links > 0
    return pa.table({"doc_id": docs[keep], "links": links[keep], "reached": docs[root][keep]})


def _near_groups(texts: DataFrame, profile: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """(doc_id, near) of the documents that share a part with another; those that may link have
    the same ``near``.

    Unrelated texts share a part by chance now and then, and would chain all groups into one. So
    where few documents share a part, each pair must also be close enough by its sketches.
    """
    keys = texts.mapInArrow(lambda b: _keys(b, width, threshold), "key bigint, doc_id bigint")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("top"), F.count("*").alias("n"))
    shared = written(shared.where("pivot < top").select("key", "pivot", "n"), "shared-parts")
    rows = written(keys.join(shared, "key"), "part-members")
    many = rows.where((F.col("n") > FEW_SETS) & (F.col("doc_id") != F.col("pivot"))).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    few = rows.where(F.col("n") <= FEW_SETS)
    few = few.select("key", F.col("doc_id").alias("a")).join(few.select("key", F.col("doc_id").alias("b")), "key").where("a < b")
    few = written(few.select("a", "b").distinct(), "part-pairs")
    sketches = profile.where("doc_id is not null").select("doc_id", "n_shingles", "sketch")
    for side in ("a", "b"):
        few = few.join(sketches.toDF(side, f"{side}_n", f"{side}_sketch"), side)
    apart = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    most = (1 - threshold) / (1 + threshold)  # of both sizes, for linked sets
    few = few.where(apart * most.denominator <= (F.col("a_n") + F.col("b_n")) * most.numerator)
    return connected_components(many.union(few.select("a", "b")).distinct()).toDF("doc_id", "near")


def _links(texts: DataFrame, profile: DataFrame, firsts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """(doc_id, links, reached) of the first documents of different sets: parts of the number of documents with
    other sets that each links with, and documents that it is connected to.

    The sets of one group and band are dealt to blocks of bounded size, and every pair of blocks
    makes a tile.
    """
    near = firsts.join(_near_groups(texts, profile, width, threshold), "doc_id").select("doc_id", "near", "set_id", "n_shingles", "copies")
    schema = "doc_id bigint, near bigint, set_id bigint, n_shingles bigint, copies bigint, band bigint"
    near = written(near.mapInArrow(lambda b: _in_bands(b, threshold), schema), "near-sets")
    blocks = F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("n_shingles") / TILE_ITEMS)).cast("int")
    blocks = near.groupBy("near", "band").agg(blocks.alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    placed = near.join(written(blocks, "tiles"), ["near", "band"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    packed = texts.mapInArrow(_packed, "doc_id bigint, packed binary")
    # The texts are shuffled at any size, so that small tables run the plan of large ones.
    members = packed.hint("merge").join(written(placed, "placed-sets"), "doc_id")
    members = members.select("near", "band", "block", "blocks", "doc_id", "set_id", "copies", "packed").groupBy("near", "band", "block")
    packs = members.applyInArrow(lambda t: _block(t, width), "near bigint, band bigint, block int, blocks int, sets binary")
    tiles = packs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.select("near", "band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "sets")
    return tiles.groupBy("near", "band", "i", "j").applyInArrow(lambda t: _tile_links(t, threshold), "doc_id bigint, links bigint, reached bigint")


def jaccard_components(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each document: doc_id, n_shingles, n_links and component_id.

    Words are lower-cased (A-Z) runs without white space; a document's set holds its distinct runs
    of ``width`` words, or all its words as one run if it has fewer. Documents link when the
    Jaccard similarity of their sets reaches ``threshold``. ``n_links`` counts the other documents linked
    directly, exact copies included, and ``component_id`` is the smallest doc_id that links reach. All links count: there is no limit on partners or group sizes.

    A document that is null, empty or blank has an empty set and links with nothing. Rows with a null
    doc_id cannot be named in a link: they are returned with a null component_id and no links. A
    repeated row is returned as often as it comes and counts as one more document. Of the input's columns only doc_id and text are used.
    """
    threshold_ = Fraction(str(threshold))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    profile = written(texts.mapInArrow(lambda b: _profile(b, width), "doc_id bigint, n_shingles bigint, set_id bigint, sketch array<bigint>"), "shingle-sets")
    named = profile.where("n_shingles > 0 and doc_id is not null")
    firsts = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    links = written(_links(texts.where("doc_id is not null"), profile, firsts, width, threshold_), "set-links")
    reached = connected_components(links.select("doc_id", "reached")).toDF("doc_id", "component_id")
    ids = firsts.join(reached, "doc_id", "left").join(links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    ids = ids.select("set_id", n_links.alias("n_links"), F.coalesce("component_id", "doc_id").alias("component_id"))
    links_any = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    own = F.when(links_any, F.col("component_id")).otherwise(F.col("doc_id"))
    rows = profile.join(written(ids, "set-components"), "set_id", "left")
    return rows.select("doc_id", "n_shingles", own.alias("component_id"), F.when(links_any, F.col("n_links")).otherwise(0).alias("n_links"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-equal documents: three-word runs, Jaccard similarity of 0.9 or more."""
    return jaccard_components(read(spark, tables_dir, "documents"), width=3, threshold=0.9)
