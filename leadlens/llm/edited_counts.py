"""Token counts of documents under edits, without encoding whole texts again.

A text is held in pieces that end where no token can reach across: before a single space that
follows a letter or sign and precedes one. A segment tree over the pieces holds their
characters and tokens. An edit encodes only the pieces it touches, and a neighbour where the border
between them is no longer safe, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.text_arrays import slices

#: The split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 256
_SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")


class CountedText:
    """A text with its token count, kept current under edits."""

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self.encoding, self.encoded_chars = encoding, 0
        cuts, at = [0], PIECE_CHARS
        while at < len(text) and (cut := _SAFE_CUT.search(text, at)):
            cuts.append(cut.start())
            at = cut.start() + PIECE_CHARS
        self.pieces = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        self.width = 1 << (len(self.pieces) - 1).bit_length()
        empty = self.width - len(self.pieces)
        levels = [[(len(p), self._count(p)) for p in self.pieces] + [(0, 0)] * empty]
        while len(levels[-1]) > 1:
            below = levels[-1]
            levels.append([(a[0] + b[0], a[1] + b[1]) for a, b in zip(below[::2], below[1::2])])
        self.tree = [(0, 0), *(node for level in reversed(levels) for node in level)]

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.encoding.encode_ordinary(text))

    @property
    def tokens(self) -> int:
        return self.tree[1][1]

    def __str__(self) -> str:
        return "".join(self.pieces)

    def _find(self, at: int) -> tuple[int, int]:
        """The piece that holds a character offset, and the offset within it."""
        node = 1
        while node < self.width:
            node *= 2
            if at > self.tree[node][0] or (at == self.tree[node][0] and self.tree[node + 1][0]):
                at -= self.tree[node][0]
                node += 1
        return node - self.width, at

    def _set(self, piece: int, text: str) -> None:
        self.pieces[piece] = text
        node = piece + self.width
        self.tree[node] = (len(text), self._count(text) if text else 0)
        while node > 1:
            node //= 2
            left, right = self.tree[2 * node], self.tree[2 * node + 1]
            self.tree[node] = (left[0] + right[0], left[1] + right[1])

    def replace(self, at: int, length: int, text: str) -> None:
        """Put ``text`` in place of ``length`` characters from ``at`` on; offsets beyond the end mean the end."""
        size = self.tree[1][0]
        at = min(max(at, 0), size)
        stop = min(at + max(length, 0), size)
        (first, start), (last, end) = self._find(at), self._find(stop)
        new = self.pieces[first][:start] + text + self.pieces[last][end:]
        for side in (-1, 1):  # take in neighbours until both borders are safe
            while True:
                other = (first if side < 0 else last) + side
                while 0 <= other < len(self.pieces) and not self.pieces[other]:
                    other += side
                if not 0 <= other < len(self.pieces):
                    break
                left, right = (self.pieces[other], new) if side < 0 else (new, self.pieces[other])
                if new and _SAFE_CUT.match(left[-1] + right[:2], 1):
                    break
                new, first, last = left + right, min(first, other), max(last, other)
        for piece in range(first + 1, last + 1):
            if self.pieces[piece]:
                self._set(piece, "")
        self._set(first, new)


_ENCODINGS: dict[int, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    key = hash(ranks)
    if key not in _ENCODINGS:  # kept for the later tasks of this worker
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[key] = tiktoken.Encoding("edited", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _ENCODINGS[key]


def _counted(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(ranks)
    for batch in slices(batches):
        rows = []
        for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
            counted = CountedText(text or "", encoding)
            before, whole = counted.tokens, counted.encoded_chars
            for edit in edits or ():
                counted.replace(edit["at"] or 0, edit["length"] or 0, edit["inserted"] or "")
            rows.append((before, counted.tokens, len(edits or ()), counted.encoded_chars - whole))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "tokens_before", "tokens_after", "n_edits", "encoded_chars"])


def edited_token_counts(docs: DataFrame, edits: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Token counts of every document before and after its edits, in order.

    ``edits`` has doc_id, step, at, length and inserted: at each step, ``length`` characters from ``at``
    on give way to ``inserted``. Returns doc_id, tokens_before, tokens_after, n_edits and
    encoded_chars, the characters that the edits made it encode again. ``ranks_file`` is a rank file
    of a byte-level vocabulary, by default ``byte_bpe_50k.tiktoken`` in the folder named by
    TOKENIZER_DIR.

    Documents without edits keep their count; null texts count as empty. A null offset, length or
    insertion means 0 or nothing. Edits with a null doc_id, or of no document, are ignored. Rows that
    repeat a doc_id each get its edits. Equal steps apply by offset, length and insertion.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    steps = F.array_sort(F.collect_list(F.struct("step", "at", "length", "inserted")))
    grouped = edits.where("doc_id is not null").groupBy("doc_id").agg(steps.alias("edits"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(grouped, "doc_id", "left").select("doc_id", "text", "edits")
    schema = "doc_id bigint, tokens_before bigint, tokens_after bigint, n_edits bigint, encoded_chars bigint"
    return texts.mapInArrow(lambda b: _counted(b, ranks), schema)
