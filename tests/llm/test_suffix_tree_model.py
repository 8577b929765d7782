"""The suffix-tree language model against a plain one with dictionaries, and on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from leadlens.llm import suffix_tree_model as module

SCHEMA = "doc_id bigint, text string, row string, learn int"


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


def plain_scores(rows: list[tuple], gain: float, weight: float) -> list[tuple]:
    """All columns but train_tokens; no two words of the test share a class."""
    learned = [tokens(r[1]) for r in rows if r[0] is not None and r[0] % 3]
    count = Counter(w for t in learned for w in t)
    n, v = sum(count.values()), len(count)
    root_mass = n + v + 0.5 * (module.CLASSES - v)
    root = lambda w: (count[w] + (1.0 if w in count else 0.5)) / root_mass
    events = lambda t: [(tuple(([""] * 3 + t[:i])[::-1][:3]), w) for i, w in enumerate(t)]
    follows: dict[tuple, Counter] = defaultdict(Counter)
    for t in learned:
        for before, w in events(t):
            for length in (1, 2, 3):
                follows[before[:length]][w] += 1

    def refined(context, w, parent):
        seen = follows[context]
        total = seen.total() + weight * len(seen)
        return (seen[w] + weight * len(seen) * parent) / total if total else parent

    kept = {(): True}

    def chance(context, w):
        p = root(w)
        for length in range(1, len(context) + 1):
            if not kept.get(context[:length]):
                break
            p = refined(context[:length], w, p)
        return p

    for context in sorted(list(follows), key=len):
        parent = {w: chance(context[:-1], w) for w in follows[context]}
        better = sum(c * math.log(refined(context, w, parent[w]) / parent[w]) for w, c in follows[context].items())
        kept[context] = kept[context[:-1]] and better >= gain
    share = lambda w: (count[w] + 0.5) / (count[w] + 1.0) if w in count else 1.0
    out = []
    for doc_id, text, *_ in rows:
        t = tokens(text)
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)
        score = sum(math.log10(chance(before, w) * share(w)) for before, w in events(t))
        out.append((doc_id, doc_id is None or doc_id % 3 == 0, len(t), sum(w in count for w in t), base, score))
    return out


def made_up_texts(n: int = 150) -> list[tuple]:
    """Texts of few words, with sentences that come again, and columns named as the model's own."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    sentences = [" ".join(pick.choices(words, k=9)) for _ in range(12)]
    rows = [(i, " ".join(pick.choice(sentences) if pick.random() < 0.5 else pick.choice(words[:6]) for _ in range(pick.randint(1, 9))), "x", 1) for i in range(n)]
    odd = [None, "", " \t\n", "W1 w1 W2", "new words\x1fonly", "the " * 5000]
    return rows + [(n + i, t, None, 0) for i, t in enumerate(odd)] + [rows[3], rows[4], (None, "w1 w2", "x", 1)]


@pytest.mark.parametrize("gain", [2.0, -math.inf])
@pytest.mark.parametrize(("task_bytes", "heavy"), [(1 << 24, 1), (900, 25)])
def test_equals_a_plain_model(spark, monkeypatch, gain, task_bytes, heavy):
    # With small parts and many heavy contexts, the counts of most contexts come from several tasks.
    monkeypatch.setattr(module, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(module, "HEAVY_PART", heavy)
    rows = made_up_texts()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in module.score_texts(df, "doc_id % 3 != 0", gain, 4.0).drop("train_tokens").collect()), key=str)
    want = sorted(plain_scores(rows, gain, 4.0), key=str)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])
    if heavy == 1 or gain < 0:  # heavy contexts stay without a test of their gain
        assert [g[5] for g in got] == pytest.approx([w[5] for w in want])


def test_order_of_words_matters_on_held_out_texts(spark):
    pick = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    sentences = [pick.choices(words, k=12) for _ in range(30)]
    rows = [(i + 1, " ".join(sum(pick.sample(sentences, 3), [])), "x", 1) for i in range(200) if (i + 1) % 3]
    rows += [(0, " ".join(sentences[0] + sentences[1]), "x", 1), (3, " ".join(sorted(sentences[0] + sentences[1])), "x", 1)]
    got = {r.doc_id: r for r in module.score_texts(spark.createDataFrame(rows, SCHEMA), "doc_id % 3 != 0").collect()}
    assert got[0].held_out and got[0].base_score == pytest.approx(got[3].base_score)
    assert got[0].score > 0.5 * got[0].base_score
    assert got[3].score < got[0].score - 20


def test_nothing_to_score_or_to_learn(spark):
    df = spark.createDataFrame([(3, "some text", "x", 1)], SCHEMA)
    only = module.score_texts(df, "doc_id % 3 != 0").first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.base_score) == (3, 0, 0, 0.0) and only.score < 0
    assert module.score_texts(df.where("false"), "true").count() == 0
