"""A language model of words with contexts of variable length: a probabilistic suffix tree.

Words hash to 65,535 classes, and the end of a text is one more. The tree's nodes are contexts of up to three
classes, latest first. A node stays if its own distribution of the next class explains the learned texts better
than its parent's by a set gain; its counts are smoothed with the parent's distribution. A text's probability takes
the longest context that stayed, and then the word's share of its class.

The counts live on the executors, however large they grow. Each part of a text is sent to the task that holds
the subtree of its latest word, and only sums for each text return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import read, written
from leadlens.llm.text_arrays import Words, slices

LONGEST = 3  # classes in a context; with the next one they fill 64 bits
CLASS_BITS = 16
CLASSES = 1 << CLASS_BITS
LEAST_GAIN = 2.0  # natural log units by which a context must beat its parent
PARENT_WEIGHT = 4.0  # counts that the parent's distribution stands for, for each different next class
TASK_BYTES = 24 << 20  # text whose words one task counts
WORDS_AT_ONCE = 1 << 18
HEAVY_PART = 256  # contexts before more than this part of all words are counted apart
PACKED = "part int, block bigint, texts binary, learned binary, sizes binary, words binary, copies binary"


class HeavyContexts(NamedTuple):
    """Counts of the contexts of one length that are too frequent for one task; at most HEAVY_PART of them."""

    contexts: np.ndarray  # sorted
    sizes: np.ndarray
    kinds: np.ndarray
    followed: np.ndarray  # context and next class, sorted
    counts: np.ndarray


COUNTED = {"n_tokens": np.uint64, "n_known": np.uint64, "ends": np.uint64, "counts_log": np.float64, "share_log": np.float64}
SCORED = {"class_log": np.float64}


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` in one binary value between each two bounds."""
    bounds = (bounds * values[:1].nbytes if len(values) else bounds * 0).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(table: pa.Table, name: str, kind: type | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted keys, and where."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)), at


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A 48-bit number for each word and for each text's end, which is 0, and the place of its text."""
    words = Words(part.column("text"))
    numbers = np.maximum(words.hashes(lower=True) >> np.uint64(16), np.uint64(1))
    return np.insert(numbers, words.first[1:], 0), np.repeat(np.arange(len(part)), np.diff(words.first) + 1)


def _classes(numbers: np.ndarray) -> np.ndarray:
    return np.where(numbers == 0, 0, numbers % np.uint64(CLASSES - 1) + np.uint64(1))


def _windows(numbers: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each token the three classes before it, latest first, and its own, in 64 bits. Before a text all are 0."""
    classes = _classes(numbers)
    place = np.arange(len(text)) - np.searchsorted(text, text)
    out = classes.copy()
    for back in range(1, LONGEST + 1):
        before = np.where(place >= back, np.roll(classes, back), np.uint64(0))
        out |= before << np.uint64(CLASS_BITS * (LONGEST + 1 - back))
    return out


def _small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        for start in range(0, len(part), CLASSES):
            yield part.slice(start, CLASSES)


def _packed(part: np.ndarray, text: np.ndarray, batch: pa.RecordBatch, words: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
    """One row for each part number, with its words text by text."""
    order = np.argsort(part.astype(np.uint16) if part.max(initial=0) < CLASSES else part, kind="stable")
    part, text = part[order], text[order]
    changes = lambda *arrays: np.flatnonzero(np.concatenate([np.ones(min(1, len(arrays[0])), bool), np.any([a[1:] != a[:-1] for a in arrays], 0)]))
    starts = changes(part, text)
    first = changes(part[starts])
    runs, cuts = np.append(first, len(starts)), np.append(starts[first], len(part))

    keys, learned = batch.column("row").to_numpy(), batch.column("learn").to_numpy(zero_copy_only=False).astype(np.uint8)
    owner = text[starts]
    columns = [
        pa.array(part[starts[first]].astype(np.int32)),
        pa.array(np.full(len(first), keys[0] if len(keys) else 0)),
        _binary(keys[owner], runs),
        _binary(learned[owner], runs),
        _binary(np.diff(np.append(starts, len(part))).astype(np.uint32), runs),
        _binary(words[order], cuts),
        _binary(copies[order] if len(copies) else copies, cuts),
    ]
    return pa.RecordBatch.from_arrays(columns, ["part", "block", "texts", "learned", "sizes", "words", "copies"])


def _unpacked(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, ...]:
    """The texts of one part; for each word its text's place and whether it is learned; the words and their copies."""
    sizes = _joined(table, "sizes", np.uint32)
    texts = _joined(table, "texts", np.int64)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    return texts, text, np.repeat(_joined(table, "learned", np.uint8), sizes).astype(bool), _joined(table, "words", kind), _joined(table, "copies", np.uint32)


def _answers(table: pa.Table, figures: dict[str, type], values: list[np.ndarray]) -> pa.Table:
    """The figures of a part's texts, in one row for each block of texts that sent words."""
    bounds = np.cumsum([0, *(len(t) // 8 for t in table.column("texts").to_pylist())])
    columns = {name: _binary(v.astype(kind), bounds) for (name, kind), v in zip(figures.items(), values)}
    return pa.table({"block": table.column("block"), "texts": table.column("texts"), **columns})


def _summed(table: pa.Table, figures: dict[str, type]) -> pa.Table:
    """The sums of each text's figures over all parts, for the texts of one block."""
    texts, text = np.unique(_joined(table, "texts", np.int64), return_inverse=True)
    return pa.table({"row": texts, **{name: np.bincount(text, _joined(table, name, kind), len(texts)) for name, kind in figures.items()}})


def _text_sums(answers: DataFrame, figures: dict[str, type]) -> DataFrame:
    """One row for each different text with its figures."""
    schema = ", ".join(["row bigint", *(f"{name} double" for name in figures)])
    by_block = answers.groupBy("block").applyInArrow(lambda t: _summed(t, figures), schema)
    return by_block.groupBy("row").agg(*(F.sum(name).alias(name) for name in figures))


def _word_counts(table: pa.Table) -> pa.Table:
    """For each text: its tokens, known ones, ends, and the logs of their counts and of their shares in their classes.

    The row without a block holds figures of classes instead: all tokens, learned tokens and different learned ones.
    """
    texts, text, learned, short, copies = _unpacked(table, np.dtype((np.uint8, 6)))
    numbers = np.zeros((len(short), 8), np.uint8)
    numbers[:, :6] = short
    words, word = np.unique(numbers.view(np.uint64).ravel(), return_inverse=True)
    count = np.bincount(word, copies * learned, len(words))
    kinds, kind = np.unique(_classes(words), return_inverse=True)
    tokens = np.bincount(kind, np.bincount(word, copies, len(words)))
    learned_tokens, different = np.bincount(kind, count), np.bincount(kind, count > 0)
    mass = learned_tokens + 0.5 * different + 0.5
    per_text = lambda values: np.bincount(text, copies * values[word], len(texts))
    sums = [per_text(np.ones(len(words))), per_text(count > 0), per_text(words == 0)]
    logs = [per_text(np.log10(count + 0.5)), per_text(np.log10((count + 0.5) / mass[kind]))]
    classes = {name: _binary(v.astype(t), np.array([0, len(v)])) for (name, t), v in zip(COUNTED.items(), (tokens, learned_tokens, different))}
    classes = pa.table({"block": pa.array([None], pa.int64()), "texts": _binary(kinds.astype(np.int64), np.array([0, len(kinds)])), **classes})
    return pa.concat_tables([_answers(table, COUNTED, sums + logs), classes], promote_options="default")


def _chances(windows: np.ndarray, learned: np.ndarray, root: np.ndarray, heavy: list[HeavyContexts], least_gain: float, parent_weight: float) -> np.ndarray:
    """The probability of each window's last class, from sorted windows that hold whole subtrees."""
    following = windows & np.uint64(CLASSES - 1)
    chance, alive = root[following.astype(np.int64)], np.ones(len(windows), bool)
    for length in range(1, LONGEST + 1):
        context = windows >> np.uint64(CLASS_BITS * (LONGEST + 1 - length))
        node = np.cumsum(np.append(False, context[1:] != context[:-1]))
        pairs, pair = np.unique(context << np.uint64(CLASS_BITS) | following, return_inverse=True)
        example = np.zeros(len(pairs), np.int64)
        example[pair] = np.arange(len(pair))
        count = np.bincount(pair, learned, len(pairs))
        size, kinds = np.bincount(node, learned), np.bincount(node[example], count > 0)
        is_heavy = np.zeros(len(size), bool)
        if length <= len(heavy):
            counted = heavy[length - 1]
            heads = context[np.flatnonzero(np.append(True, node[1:] != node[:-1]))]
            is_heavy, at = _found(counted.contexts, heads)
            size[is_heavy], kinds[is_heavy] = counted.sizes[at[is_heavy]], counted.kinds[at[is_heavy]]
            seen, at = _found(counted.followed, pairs)
            inside = is_heavy[node[example]]
            count[inside] = np.where(seen, counted.counts[at] if len(counted.counts) else 0, 0)[inside]
        weight = parent_weight * kinds
        total = (size + weight)[node]
        refined = np.where(total > 0, (count[pair] + weight[node] * chance) / np.maximum(total, 1), chance)
        gain = np.bincount(node, learned * np.log(refined / chance))
        alive &= (is_heavy | (gain >= least_gain))[node]
        chance = np.where(alive, refined, chance)
    return chance


def _class_logs(table: pa.Table, *model) -> pa.Table:
    """For each text, the log of the probabilities of its classes, over the contexts of one part."""
    texts, text, learned, windows, _ = _unpacked(table, np.uint64)
    order = np.argsort(windows)
    windows, text, learned = windows[order], text[order], learned[order]
    del order
    # Subtrees are independent, so a few at a time are in memory.
    latest = windows >> np.uint64(CLASS_BITS * LONGEST)
    sums, start = np.zeros(len(texts)), 0
    while start < len(windows):
        end = np.searchsorted(latest, latest[min(start + WORDS_AT_ONCE, len(latest)) - 1], "right")
        logs = np.log10(_chances(windows[start:end], learned[start:end], *model))
        sums += np.bincount(text[start:end], logs, len(texts))
        start = end
    return _answers(table, SCORED, [sums])


def _heavy_contexts(texts: DataFrame, tokens: int, by_class: np.ndarray) -> list[HeavyContexts]:
    """The counts of too frequent contexts, by length."""
    least = tokens / HEAVY_PART
    contexts, out = np.flatnonzero(by_class > least).astype(np.uint64), []
    while len(contexts) and len(out) < LONGEST:
        shift = np.uint64(CLASS_BITS * (LONGEST - len(out)))

        def count(batches: Iterator[pa.RecordBatch], contexts=contexts, shift=shift) -> Iterator[pa.RecordBatch]:
            for batch in _small_parts(batches):
                numbers, text = _tokens(batch)
                windows = _windows(numbers, text)
                inside = _found(contexts, windows >> shift)[0]
                pairs = (windows >> shift << np.uint64(CLASS_BITS) | windows & np.uint64(CLASSES - 1))[inside]
                learned = batch.column("learn").to_numpy(zero_copy_only=False)[text[inside]]
                pairs, pair = np.unique(pairs, return_inverse=True)
                sums = [np.bincount(pair, w, len(pairs)).astype(np.int64) for w in (None, learned)]
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), *map(pa.array, sums)], ["pair", "n", "learned"])

        # At most HEAVY_PART contexts with 65,536 next classes each.
        counted = texts.mapInArrow(count, "pair bigint, n bigint, learned bigint").groupBy("pair").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))
        rows = counted.toArrow()
        pairs = rows.column("pair").to_numpy().view(np.uint64)
        order = np.argsort(pairs)
        pairs, n, learned = pairs[order], rows.column("n").to_numpy()[order], rows.column("learned").to_numpy()[order]
        node = _found(contexts, pairs >> np.uint64(CLASS_BITS))[1]
        out.append(HeavyContexts(contexts, np.bincount(node, learned, len(contexts)), np.bincount(node, learned > 0, len(contexts)), pairs[learned > 0], learned[learned > 0]))
        # Words a, b in a row are "b after a": one more class in front of the context a.
        longer = pairs[n > least]
        width = np.uint64(CLASS_BITS * len(out))
        contexts = np.sort((longer & np.uint64(CLASSES - 1)) << width | longer >> np.uint64(CLASS_BITS)) if len(out) < LONGEST else contexts[:0]
    return out


def score_texts(docs: DataFrame, learn: str, least_gain: float = LEAST_GAIN, parent_weight: float = PARENT_WEIGHT) -> DataFrame:
    """One row for each document: the log10 probability of its text under the model and under single-word counts.

    The model learns from the rows that meet the SQL condition ``learn``, and scores all. Tokens are words, with A-Z in
    lower case, and one end for each text. ``base_score`` gives a token that was learned c times the probability
    (c + 0.5) / (N + 0.5 * (V + 1)), with N learned tokens, V of them different. Columns: doc_id, held_out, n_tokens,
    n_known (tokens with c > 0), train_tokens (N), base_score, score.

    A null or empty text has its end only. Rows for which the condition is null are not learned from. Each repeated
    row is learned and scored like any other. Only doc_id, text and the columns of ``learn`` are used. Texts may
    have any length.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.expr(f"coalesce({learn}, false)").alias("learn"), "text")
    texts = rows.select("row", "learn", "text")
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES + 1

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_parts(batches):
            numbers, text = _tokens(batch)
            keys, copies = np.unique(text.astype(np.uint64) << np.uint64(48) | numbers, return_counts=True)
            numbers = keys & np.uint64((1 << 48) - 1)
            short = numbers.view(np.uint8).reshape(-1, 8)[:, :6]
            yield _packed(_classes(numbers) % np.uint64(parts), keys >> np.uint64(48), batch, short, copies.astype(np.uint32))

    schema = ", ".join(["block bigint", "texts binary", *(f"{name} binary" for name in COUNTED)])
    counted = written(texts.mapInArrow(words, PACKED).groupBy("part").applyInArrow(_word_counts, schema), "word-counts")
    classes = counted.where("block is null").toArrow()
    by_class, learned, different = np.zeros((3, CLASSES))
    for total, name in ((by_class, "n_tokens"), (learned, "n_known"), (different, "ends")):
        total[_joined(classes, "texts", np.int64)] = _joined(classes, name, np.uint64)
    root = learned + 0.5 * different + 0.5
    root /= root.sum()
    heavy = _heavy_contexts(texts, int(by_class.sum()), by_class)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_parts(batches):
            numbers, text = _tokens(batch)
            windows = _windows(numbers, text)
            # The shortest context that one task can hold names the task.
            key = windows >> np.uint64(CLASS_BITS * LONGEST)
            for length, counted in enumerate(heavy, 1):
                is_heavy = _found(counted.contexts, windows >> np.uint64(CLASS_BITS * (LONGEST + 1 - length)))[0]
                key = np.where(is_heavy, windows >> np.uint64(CLASS_BITS * max(0, LONGEST - length)), key)
            part = (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
            yield _packed(part, text, batch, windows, np.zeros(0, np.uint32))

    model = (root, heavy, least_gain, parent_weight)
    logs = texts.mapInArrow(contexts, PACKED).groupBy("part").applyInArrow(lambda t: _class_logs(t, *model), "block bigint, texts binary, class_log binary")
    logs = written(_text_sums(logs, SCORED), "class-logs")
    sums = _text_sums(counted.where("block is not null"), COUNTED)
    n, v = int(learned.sum()), int(different.sum())
    each = lambda c: F.col(c) / F.col("ends")  # equal rows have one sum
    found = rows.select("doc_id", "row", (~F.col("learn")).alias("held_out")).join(sums, "row").join(logs, "row")
    return found.select(
        "doc_id",
        "held_out",
        each("n_tokens").cast("bigint").alias("n_tokens"),
        each("n_known").cast("bigint").alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (each("counts_log") - each("n_tokens") * float(np.log10(n + 0.5 * (v + 1)))).alias("base_score"),
        ((F.col("share_log") + F.col("class_log")) / F.col("ends")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them, as the checksums of their ids say."""
    return score_texts(read(spark, tables_dir, "documents"), "crc32(cast(doc_id as string)) % 5 != 1")
