"""Quality rules for texts: counts of words, symbols and repetition, and tokeniser fertility.

A public vocabulary measures how a text falls into tokens: characters per token, the share of
byte-fallback tokens, and the entropy of the tokens. For each language the corpus itself gives
the usual band of each measure; a text outside a band is rejected.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import read, written
from leadlens.llm.text_arrays import Words, sequence_hashes, slices

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
REPEAT_WINDOW = 5
#: Bands reach this many quartile distances beyond the quartiles: below, above.
BANDS = {"chars_per_token": (1.5, 3.0), "byte_share": (None, 6.0), "entropy": (6.0, None)}
#: Measures of shorter texts scatter more, so their bands are wider.
FULL_TOKENS = 400
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
_SCHEMA = "doc_id bigint, lang string, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", " + ", ".join(f"{c} double" for c in BANDS)


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(grams: np.ndarray, n: int) -> int:
    """Words of n that lie in a window found twice or more; ``grams`` has a hash of each window."""
    _, where, count = np.unique(grams, return_inverse=True, return_counts=True)
    steps = np.zeros(n + 1, np.int64)
    begins = np.flatnonzero(count[where] > 1)
    np.add.at(steps, begins, 1)
    np.add.at(steps, begins + REPEAT_WINDOW, -1)
    return int((np.cumsum(steps) > 0).sum())


def _measures(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    fallback = np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])
    for batch in slices(batches):
        words = Words(batch.column("text"))
        grams = sequence_hashes(words.hashes(), REPEAT_WINDOW)
        letters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        symbols = np.concatenate(([0], np.cumsum(SYMBOLS[words.data])))
        in_words = np.concatenate(([0], np.cumsum(letters[words.end] - letters[words.start])))
        texts = [t or "" for t in batch.column("text").to_pylist()]
        rows = []
        for k, tokens in enumerate(pieces.encode(texts, num_threads=1)):
            a, b = words.first[k : k + 2].tolist()
            repeated = _repeated_words(grams[a : b - REPEAT_WINDOW + 1], b - a) if b - a > REPEAT_WINDOW else 0
            chars = int(in_words[b] - in_words[a])
            found = symbols[words.offsets[k + 1]] - symbols[words.offsets[k]]
            ids = np.array(tokens, np.int64)
            share = np.unique(ids, return_counts=True)[1] / max(1, len(ids))
            entropy = float(-(share * np.log2(share)).sum()) / np.log2(max(2, len(ids)))
            counts = (b - a, chars, int(found), _duplicate_lines(texts[k]), repeated, len(ids))
            rows.append((*counts, chars / max(1, len(ids)), float(fallback[ids].mean()) if len(ids) else 0.0, entropy))
        kinds = [pa.int64()] * len(_COUNTS) + [pa.float64()] * len(BANDS)
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *columns], ["doc_id", "lang", *_COUNTS, *BANDS])


def _inside(measure: str) -> Column:
    """Whether a measure lies in its language's band, given as quartiles ``<measure>_q``."""
    below, above = BANDS[measure]
    low, high = F.col(f"{measure}_q")[0], F.col(f"{measure}_q")[1]
    reach = F.greatest(high - low, F.lit(0.01)) * F.greatest(F.lit(1.0), F.sqrt(FULL_TOKENS / F.greatest("n_tokens", F.lit(1))))
    fits = F.lit(True)
    if below is not None:
        fits = fits & (F.col(measure) >= low - reach * below)
    if above is not None:
        fits = fits & (F.col(measure) <= high + reach * above)
    return fits


def judge_quality(docs: DataFrame, model: str | None = None) -> DataFrame:
    """One row for each document: its counts, base_failed, kept, and the fertility measures.

    ``base_failed`` marks texts of fewer than 10 words, or with over 20 % of their words in
    repeated 5-word windows. ``kept`` is false for those and for texts outside a band of their
    language. The bands come from all documents that pass the base rules; rows with a null
    language form one group. ``model`` is the path of a vocabulary with byte fallback, by default
    ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.

    Null and empty texts have no words and fail. Repeated rows and null ids come back as they are.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    measured = written(texts.mapInArrow(lambda b: _measures(b, content), _SCHEMA), "fertility")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_q") for m in BANDS]
    bands = measured.where("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(*quartiles)
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    usual = _inside("chars_per_token") & _inside("byte_share") & _inside("entropy")
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(False))
    return judged.select("doc_id", *_COUNTS[:5], "base_failed", kept.alias("kept"), "n_tokens", *BANDS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge_quality(read(spark, tables_dir, "documents"))
