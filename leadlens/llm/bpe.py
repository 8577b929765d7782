"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

Every prefix of a word has exactly one encoding, so it is enough to store the last token of each
prefix. A token that ends a prefix is that last token if it is compatible with the last token of
the prefix before it: the two, joined and encoded, give themselves again. Following the
stored tokens back from the end of a word gives its encoding.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import read
from leadlens.llm.text_arrays import slices

CACHED_WORDS = 400_000
_END = "\0"
#: White space as the tokenizer file's patterns take it.
_SPACE = r"\t-\r\x85\p{Z}"


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file.

    The file is a JSON byte-level BPE with a word-end suffix, an inverted split pattern and
    lower-casing. Its model is applied here; no tokenizer library runs.
    """

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        self.suffix = model["end_of_word_suffix"]
        self.names = {i: t for t, i in model["vocab"].items()}
        self.names |= {t["id"]: t["content"] for t in tokenizer["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = next(p for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", _SPACE)).findall
        self.letters = _byte_letters()
        self.ranks = {tuple(m): k for k, m in enumerate(model["merges"])}
        self.halves = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.vocab = model["vocab"]
        self.automaton = ahocorasick.Automaton()
        for token, i in model["vocab"].items():
            letters = token.removesuffix(self.suffix) + _END if token.endswith(self.suffix) else token
            if letters != _END and self._merged(self._symbols(token)) == [token]:
                self.automaton.add_word(letters, (i, len(letters)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[bytes, int, str]] = {}

    def _symbols(self, token: str) -> list[str]:
        if not token.endswith(self.suffix):
            return list(token)
        letters = token.removesuffix(self.suffix)
        return [*letters[:-1], letters[-1:] + self.suffix]

    def _merged(self, symbols: list[str]) -> list[str]:
        """The symbols after all merges, in order of rank, the leftmost first."""
        while len(symbols) > 1:
            ranks = [self.ranks.get(p, len(self.ranks)) for p in zip(symbols, symbols[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] == len(self.ranks):
                break
            symbols = [*symbols[:k], symbols[k] + symbols[k + 1], *symbols[k + 2 :]]
        return symbols

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that lie at one end of a token while it is built, each with the rank of the merge
        that takes it up."""
        out = [(token, len(self.ranks))]
        while halves := self.halves.get(token):
            token = halves[side]
            out.append((token, self.ranks[halves]))
        return out

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge across the boundary comes before those that build the two tokens."""
        rank = self.ranks.get
        heads = self._edge(self.names[right], 0)
        for a, a_ends in self._edge(self.names[left], 1):
            for b, b_ends in heads:
                if (across := rank((a, b))) is not None and across < a_ends and across <= b_ends:
                    return False
        return True

    def _ids(self, word: str) -> list[int]:
        """The ids of one word, from the last token of each of its prefixes."""
        letters = "".join(map(self.letters.__getitem__, word.encode())) + _END
        last: list[tuple[int, int] | None] = [None] * (len(letters) + 1)
        pairs = self.pairs
        for end, (token, length) in self.automaton.iter(letters):
            if last[end + 1] is None:
                start = end + 1 - length
                if start:
                    before = last[start]
                    if before is None:
                        continue
                    pair = (before[0], token)
                    if (fits := pairs.get(pair)) is None:
                        fits = pairs[pair] = self._compatible(*pair)
                    if not fits:
                        continue
                last[end + 1] = (token, start)
        out, at = [], len(letters)
        while at:
            token, at = last[at]
            out.append(token)
        return out[::-1]

    def _word(self, word: str) -> tuple[bytes, int, str]:
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        if len(self.pairs) >= 4 * CACHED_WORDS:
            self.pairs.clear()
        ids = self._ids(word)
        found = (struct.pack(f"<{len(ids)}I", *ids), len(ids), " ".join(map(self.names.__getitem__, ids)))
        if len(word) < 64:
            self.words[word] = found
        return found

    def encode(self, text: str) -> list[tuple[bytes, int, str]]:
        """For each word of the text: its ids as little-endian bytes, their number, and the tokens."""
        out = []
        for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if k % 2:
                i = self.special[part]
                out.append((i.to_bytes(4, "little"), 1, part))
            elif part:
                # One character at a time, a capital sigma has one lower-case form.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                known = self.words.get
                out += [known(w) or self._word(w) for w in self.split(part)]
        return out


_ENCODERS: dict[int, WordEncoder] = {}


def _encoded(batches: Iterator[pa.RecordBatch], spec: str, whole: bool) -> Iterator[pa.RecordBatch]:
    key = hash(spec)
    if key not in _ENCODERS:  # kept for the later tasks of this worker
        _ENCODERS[key] = WordEncoder(spec)
    encode = _ENCODERS[key].encode
    for batch in slices(batches):
        counts, ids, texts = [], [], []
        for text in batch.column("text").to_pylist():
            words = encode(text or "")
            raw, decoded = b"".join([w[0] for w in words]), " ".join([w[2] for w in words])
            counts.append(sum([w[1] for w in words]))
            ids.append(np.frombuffer(raw, "<u4").astype(np.int32) if whole else hashlib.sha256(raw).hexdigest())
            texts.append(decoded if whole else hashlib.sha256(decoded.encode()).hexdigest())
        columns = [pa.array(counts, pa.int64()), pa.array(ids, pa.list_(pa.int32()) if whole else pa.string()), pa.array(texts, pa.string())]
        names = ["n_tokens", "ids", "decoded"] if whole else ["n_tokens", "ids_sha256", "decoded_sha256"]
        others = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in others] + columns, others + names)


def _spec(spark: SparkSession, vocabulary: str | None) -> str:
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids (array of int) and decoded text of every document.

    ``vocabulary`` is the path of a tokenizer file on the machine that plans the job; by default
    ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR. Its content travels with the tasks.

    A null or empty text has no tokens and decodes to an empty text. Rows are handled one by one, so
    repeated rows and null ids come back as they are. Other columns are not used.
    """
    spec = _spec(docs.sparkSession, vocabulary)
    return docs.select("doc_id", "text").mapInArrow(lambda b: _encoded(b, spec, True), "doc_id bigint, n_tokens bigint, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """As encode_documents, with SHA-256 digests of the ids and of the decoded text in their place."""
    spec = _spec(docs.sparkSession, vocabulary)
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(lambda b: _encoded(b, spec, False), schema)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole document encoded and decoded again, as digests."""
    return encoding_digests(read(spark, tables_dir, "documents"))
