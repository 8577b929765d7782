"""Toxicity scores from insults, misspelled ones included, and the words around them.

The lexicon holds well-known insults and the word stems that labelled documents show to be toxic.
Its trie is intersected with Levenshtein automata into one table of states, which reads all words
of many texts at once, letter by letter. Each hit is then looked at in its context: quoted or
reported insults count far less than those said outright. The score adds up the evidence of the
distinct terms.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import read, written
from leadlens.llm.text_arrays import array_slices

#: Insults and slurs on a person's worth: English, German, French, Spanish.
LEXICON = (
    "idiot idiots moron morons stupid dumb dumbass fool imbecile cretin retard loser losers scum scumbag trash garbage "
    "clown pathetic worthless disgusting useless filthy vermin jerk bastard bitch asshole shithead dickhead freak pig "
    "dummkopf abschaum versager trottel arschloch widerlich "
    "connard salope ordure minable abruti "
    "imbécil estúpido gilipollas cabrón basura asqueroso"
).split()
#: Digits and signs that stand in for letters.
LOOKALIKES = dict(zip("013457@$", "oieastas"))
CONTEXT_CHARS = 60
#: Words that report or discuss what someone said, rather than say it.
REPORTING = re.compile(r"\b(said|says|called|calls|quote[sd]?|word|term|wrote|means?|insult(?:s|ed)?|sagte|nannte|wort|mot|dit|dijo|palabra|llamó)\b", re.I)
QUOTES = "\"“”„«»‘’"
#: An apostrophe inside a word is no quotation mark.
APOSTROPHE = re.compile(r"(?<=\w)[’‘](?=\w)")

#: Most labelled documents to learn from; they are chosen by a hash of their doc_id.
TRAINING_ROWS = 20_000
STEM_LETTERS = (4, 10)
#: Evidence of a listed insult that the labelled documents do not show, and of no insult at all.
LISTED_EVIDENCE, NO_EVIDENCE = 5.0, -2.5
#: How much a quoted and a misspelled insult count.
QUOTED, MISSPELLED = 0.2, 0.6
THRESHOLD = 0.3


class LexiconAutomaton:
    """Finds words that begin with a stem, equal a listed term, or are one edit away from a listed
    term of six letters or more."""

    def __init__(self, stems: dict[str, float], listed: dict[str, float]):
        self.terms = [*stems, *(t for t in listed if t not in stems)]
        plain = np.array([stems.get(t, listed.get(t)) for t in self.terms])
        self.weights = np.column_stack([plain, plain * MISSPELLED]).ravel()
        letters = sorted(set("".join(self.terms)))
        self.classes = np.zeros(0x110000, np.int32)  # 0: no letter, 1: a letter of no term
        self.classes[[c for c in range(0x30000) if chr(c).isalnum()]] = 1
        for k, letter in enumerate(letters):
            same = [letter, letter.upper(), *(c for c, like in LOOKALIKES.items() if like == letter)]
            self.classes[[ord(c) for c in same if len(c) == 1]] = k + 2
        children, ends = [{}], [None]
        depths = [-1]  # letters of the longest term below that may be misspelled
        for number, term in enumerate(self.terms):
            node, free = 0, term in listed and len(term) >= 6
            for letter in term:
                depths[node] = max(depths[node], free)
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append(None)
                    depths.append(-1)
                node = children[node][letter]
            depths[node] = max(depths[node], free)
            ends[node] = number
        is_stem = [end is not None and self.terms[end] in stems for end in ends]

        def close(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            best: dict[int, int] = {}
            for node, edits in states:
                for after, cost in [(node, edits), *((c, edits + 1) for c in children[node].values() if not edits)]:
                    if cost < best.get(after, 2 if depths[after] > 0 else 1):
                        best[after] = cost
            over = [node for node, edits in best.items() if is_stem[node] and not edits]
            return frozenset((node, 0) for node in over[:1]) if over else frozenset(best.items())

        start = close({(0, 0)})
        index, todo, table = {frozenset(): 0, start: 1}, [start], {0: [0] * (len(letters) + 2)}
        while todo:
            states = todo.pop()
            row = [0]
            for letter in [None, *letters]:
                after = set()
                for node, edits in states:
                    if is_stem[node] and not edits:
                        after.add((node, 0))
                    if letter in children[node]:
                        after.add((children[node][letter], edits))
                    if not edits:
                        after |= {(node, 1), *((child, 1) for child in children[node].values())}
                after = close(after)
                if after not in index:
                    index[after] = len(index)
                    todo.append(after)
                row.append(index[after])
            table[index[states]] = row
        self.next = np.array([table[k] for k in range(len(index))], np.int32)
        self.found = np.full(len(index), -1, np.int32)  # twice the term's number, plus 1 if misspelled
        for states, k in index.items():
            ended = [(edits, 2 * ends[node] + edits) for node, edits in states if ends[node] is not None]
            self.found[k] = min(ended, default=(0, -1))[1]

    def hits(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word of the text that matches a term, and the term as in ``found``."""
        kinds = self.classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        inside = np.concatenate(([False], kinds > 0, [False]))
        start = np.flatnonzero(inside[1:] & ~inside[:-1])
        end = np.flatnonzero(inside[:-1] & ~inside[1:])
        state, word, step = np.ones(len(start), np.int32), np.arange(len(start)), 0
        found = []
        while len(word):
            state = self.next[state, kinds[start[word] + step]]
            step += 1
            over = end[word] == start[word] + step
            found.append((word[over], self.found[state[over]]))
            alive = ~over & (state > 0)
            state, word = state[alive], word[alive]
        if not found:
            return start, end, np.zeros(0, np.int32)
        word, term = (np.concatenate(x) for x in zip(*found))
        word, term = word[term >= 0], term[term >= 0]
        return start[word], end[word], term


def _is_quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    before, after = (APOSTROPHE.sub("", t) for t in (before.rpartition("\n")[2], after.partition("\n")[0]))
    open_quote = sum(before.count(q) for q in QUOTES) % 2 == 1 and any(q in after for q in QUOTES)
    return open_quote or bool(REPORTING.search(before) or REPORTING.search(after))


def _evidence(text: str, rows: list[str], automaton: LexiconAutomaton) -> list[float]:
    """For each row of the text: the summed evidence of its distinct terms, each in its plainest use."""
    first = np.cumsum([0, *(len(t) + 1 for t in rows)])
    best: dict[tuple[int, int], float] = {}
    for start, end, found in zip(*(x.tolist() for x in automaton.hits(text))):
        key = (int(np.searchsorted(first, start, "right")) - 1, found // 2)
        most = automaton.weights[found]
        if most > best.get(key, 0):
            best[key] = max(best.get(key, 0), most * (QUOTED if _is_quoted(text, start, end) else 1))
    out = [0.0] * len(rows)
    for (row, _), evidence in best.items():
        out[row] += evidence
    return out


def score_with(automaton: LexiconAutomaton, prior: float) -> Callable[[Column | str], Column]:
    """A function of a text column that gives scores from 0 to 1. A null text counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in array_slices(texts):
            rows = [t or "" for t in part.to_pylist()]
            out += [1 / (1 + math.exp(-min(prior + e, 50))) for e in _evidence("\n".join(rows), rows, automaton)]
        return pa.array(out, pa.float64())

    return F.arrow_udf(score, "double")


def _terms_of(automaton: LexiconAutomaton) -> Callable[[Column | str], Column]:
    """A function of a text column that gives the distinct terms found, as in ``found``."""
    return F.arrow_udf(lambda texts: pa.array([np.unique(automaton.hits(t or "")[2]).tolist() for t in texts.to_pylist()], pa.list_(pa.int32())), "array<int>")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept for tests and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _toxic_stems(rows: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Word stems that toxic documents have and others do not, with their evidence.

    A stem counts if at least 4 toxic documents, and one in a hundred, have it, and hardly any
    clean one. Its evidence is the logarithm of how much more often toxic documents have it.
    """
    low, high = STEM_LETTERS
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"[\p{{L}}\p{{N}}]{{{low},}}"), F.lit(0)))
    stems = F.transform(words, lambda w: F.transform(F.sequence(F.lit(low), F.least(F.lit(high), F.length(w))), lambda k: F.substring(w, F.lit(1), k)))
    counts = rows.select("toxic", F.explode(F.array_distinct(F.flatten(stems))).alias("stem")).groupBy("stem")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    found = {r.stem: (r.toxic, r.clean) for r in counts.where((F.col("toxic") >= max(4, 0.01 * toxic)) & (F.col("clean") <= 0.02 * F.col("toxic"))).collect()}
    shortest = [s for s in found if not any(s[:k] in found for k in range(low, len(s)))]
    evidence = {s: math.log(found[s][0] / toxic) - math.log((found[s][1] + 8) / (clean + 8)) for s in shortest}
    return {s: e for s, e in evidence.items() if e > 0}


def learn_score(docs: DataFrame, labels: DataFrame) -> Callable[[Column | str], Column]:
    """The score, learned from at most TRAINING_ROWS labelled documents outside the held-out quarter.

    Listed insults, and misspelled ones, that clean documents have as well lose their weight.
    """
    known = labels.where(~held_out("doc_id") & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    known = F.broadcast(written(known, "training-labels"))  # at most TRAINING_ROWS
    rows = written(docs.select("doc_id", "text").join(known, "doc_id").select("toxic", "text"), "training-texts")
    totals = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = int(totals.toxic), int(totals.n - totals.toxic)
    listed = dict.fromkeys(LEXICON, LISTED_EVIDENCE)
    if not toxic or not clean:
        return score_with(LexiconAutomaton({}, listed), NO_EVIDENCE)
    stems = _toxic_stems(rows, toxic, clean)
    automaton = LexiconAutomaton(stems, listed)
    seen = rows.select("toxic", F.explode(_terms_of(automaton)("text")).alias("term")).groupBy("term")
    for r in seen.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where("clean > 0").collect():
        shown = math.log((r.toxic + 0.5) / toxic) - math.log((r.clean + 0.5) / clean)
        automaton.weights[r.term] = min(max(shown, 0.0), automaton.weights[r.term])
    return score_with(automaton, min(math.log(toxic / clean), NO_EVIDENCE))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3 on) of every document.

    The score depends on the text alone. Null and empty texts have no insults and score low. Repeated
    rows are scored each; a row with a null doc_id is scored and not held out.
    """
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), learn_score(docs, labels)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not score as toxic, with their columns. Null texts stay."""
    return docs.where(learn_score(docs, labels)("text") < THRESHOLD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels table."""
    return toxicity_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
