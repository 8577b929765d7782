"""Removing passages that earlier documents have, by content-defined chunks.

A gear rolling hash over the bytes decides where chunks end. The decision depends on the last
16 bytes only, so an insertion moves the cuts around it and no others, and equal passages fall
into equal chunks wherever they stand. Windows of neighbouring chunks are compared by digest, so a
passage goes only if an earlier text has it in one piece, not for common phrases in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import read, written
from leadlens.llm.text_arrays import mix, slices, text_bytes

#: One position in 16 ends a chunk; chunks have 8 bytes at least and about 256 at most.
CUT_BITS = 4
SMALLEST, LARGEST = 8, 256
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """The end offsets of the chunks of one text, given as UTF-8 bytes; no character is split."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8):  # after this, the sum of gear << age over the last 16 bytes
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint16(step))
    starts_letter = np.append((data[1:] & 0xC0) != 0x80, True)
    hits = np.flatnonzero((rolling >> np.uint16(16 - CUT_BITS) == 0) & starts_letter) + 1
    hits = hits[np.diff(hits, prepend=0) >= SMALLEST]
    ends = np.unique(np.append(hits, n))
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > LARGEST:  # no hit for long: cut at even distances
        begins = np.repeat(ends - gaps, (gaps - 1) // LARGEST)
        order = np.arange(len(begins)) - np.searchsorted(begins, begins) + 1
        extra = begins + order * LARGEST
        extra -= np.array([next(k for k in range(5) if starts_letter[e - k - 1]) for e in extra.tolist()])
        ends = np.unique(np.concatenate((ends, extra)))
    return ends


def _windows(data: np.ndarray, min_bytes: int) -> tuple[list[int], list[int], list[int]]:
    """Starts, ends and digests of the shortest runs of chunks that have ``min_bytes``, in order of start.

    There is one from every chunk onwards and one from every chunk backwards. Together they cover
    each longer run, and two texts that share a run share all windows inside it.
    """
    bounds = np.concatenate(([0], chunk_ends(data)))
    at = np.arange(len(bounds))
    onwards = np.searchsorted(bounds, bounds + min_bytes)
    backwards = np.searchsorted(bounds, bounds - min_bytes, "right") - 1
    first = np.concatenate((at[onwards < len(at)], backwards[backwards >= 0]))
    last = np.concatenate((onwards[onwards < len(at)], at[backwards >= 0]))
    first, last = np.divmod(np.unique(first * len(at) + last), len(at))
    starts, ends, view = bounds[first].tolist(), bounds[last].tolist(), memoryview(data.tobytes())
    digest = xxhash.xxh3_64_intdigest
    return starts, ends, [digest(view[a:b]) - (1 << 63) for a, b in zip(starts, ends)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            yield batch, k, data[a:b]


def _digests(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The distinct window digests of every text."""
    for batch in slices(batches):
        found = [np.unique(np.array(_windows(data, min_bytes)[2], np.int64)) for _, _, data in _texts(iter([batch]))]
        owner = np.repeat(batch.column("doc_id").to_numpy(), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(owner)], ["digest", "doc_id"])


def _without_repeats(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for _, k, data in _texts(iter([batch])):
            doc = batch.column("doc_id")[k].as_py()
            earlier = {r["digest"]: r["first"] for r in batch.column("earlier")[k].as_py() or ()}
            spans, places = [], {}
            for start, end, digest in zip(*_windows(data, min_bytes)):
                if (first := earlier.get(digest)) is None:
                    if places.setdefault(digest, end) > start:  # the first place in the text, or one that overlaps it
                        continue
                    first = doc
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = max(spans[-1][1], end)
                    spans[-1][2].add(first)
                else:
                    spans.append([start, end, {first}])
            if spans:
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                cut = np.zeros(len(data), bool)
                for a, b, _ in spans:
                    cut[a:b] = True
                repeats = [{"start": int(letters[a]), "length": int(letters[b] - letters[a]), "first_doc_ids": sorted(f)} for a, b, f in spans]
                out.append({"doc_id": doc, "text": data[~cut].tobytes().decode(), "repeats": repeats})
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_RESULT)


_SPAN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("first_doc_ids", pa.list_(pa.int64()))])
_RESULT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("repeats", pa.list_(_SPAN))])


def without_repeated_chunks(docs: DataFrame, min_bytes: int = 96) -> DataFrame:
    """The documents that repeat an earlier passage: doc_id, the text without it, and repeats.

    ``repeats`` lists each removed passage: start and length in characters of the whole text, and the
    documents that have its parts first. Every part has ``min_bytes`` at least and stands in one piece in one
    of them. The document with the smallest doc_id keeps a part; within a text, the first place
    does. Documents without repeats are not returned.

    A copy of a whole document is returned with an empty text. Null and empty texts have no parts,
    and rows with a null doc_id, which no order can place, are left out. Repeated rows count as one
    document, and each is returned. Only doc_id and text are used.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    windows = texts.mapInArrow(lambda b: _digests(b, min_bytes), "digest bigint, doc_id bigint")
    shared = windows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = written(shared.where("first < last").select("digest", "first"), "shared-windows")
    later = windows.join(shared, "digest").where("doc_id > first")
    earlier = later.groupBy("doc_id").agg(F.collect_set(F.struct("digest", "first")).alias("earlier"))
    # The texts are shuffled at any size, so that small tables run the plan of large ones.
    joined = texts.hint("merge").join(written(earlier, "earlier-windows"), "doc_id", "left")
    schema = "doc_id bigint, text string, repeats array<struct<start: int, length: int, first_doc_ids: array<bigint>>>"
    return joined.select("doc_id", "text", "earlier").mapInArrow(lambda b: _without_repeats(b, min_bytes), schema)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that repeat passages of earlier ones, without those passages."""
    return without_repeated_chunks(read(spark, tables_dir, "documents"))
