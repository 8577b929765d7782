"""The joins on text and vector similarity against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from leadlens.llm.components import connected_components
from leadlens.llm.embedding_copies import embedding_components
from leadlens.llm.jaccard_join import jaccard_components
from tests.llm.texts import SCHEMA, made_up_rows


def smallest_reached(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9), (None, 3)]
    links += [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(60)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()))
    real = [p for p in links if p[0] is not None and p[0] != p[1]]
    assert got == smallest_reached({i for p in real for i in p}, real)


@pytest.mark.parametrize(("width", "num", "den"), [(3, 9, 10), (5, 8, 10), (1, 1, 2)])
def test_jaccard_components(spark, width, num, den):
    rows = made_up_rows(220)
    sets = {}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        grams = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        if row[0] is not None:
            sets[row[0]] = grams
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]
    links = [(a, b) for a, b in links if sets[b]]
    want = smallest_reached(ids, links)
    got = jaccard_components(spark.createDataFrame(rows, SCHEMA), width, num / den).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), want[i]) for i in ids}
    assert all(r.component_id is None for r in got if r.doc_id is None)
    assert len({a for a, _ in links}) > 10


def test_every_link_of_a_large_group_counts(spark):
    pick = random.Random(6)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(300):
        words = list(base[: pick.choice([150, 150, 140, 128])])
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(500)}"
        rows.append((i, " ".join(words)))
    rows += [(900, rows[7][1]), (901, rows[7][1]), (902, "one two"), (903, None), (None, rows[7][1])]
    grams = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or {tuple(w)} for i, t in rows if t and i is not None for w in [t.split()]}
    links = [(a, b) for a in grams for b in grams if a < b and 10 * len(grams[a] & grams[b]) >= 9 * len(grams[a] | grams[b])]
    want = dict.fromkeys((r[0] for r in rows), 0)
    for a, b in links:
        want[a] += 1
        want[b] += 1
    got = jaccard_components(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 0.9).collect()
    assert len(links) > 5000 and {r.doc_id: r.n_links for r in got} == want
    reached = smallest_reached(grams, links)
    assert all(r.component_id == reached.get(r.doc_id, r.doc_id) for r in got)


def test_embedding_components(spark):
    pick = random.Random(4)
    base = [[pick.gauss(0, 1) for _ in range(24)] for _ in range(40)]
    rows = []
    for i in range(400):
        vector = [x + pick.gauss(0, pick.choice([0.02, 0.1, 0.16])) for x in pick.choice(base)]
        rows.append((i, vector, pick.choice([1, 2, None]), "x"))
    rows += [(1000, rows[0][1], 1, "copy"), (1001, rows[0][1], 1, "copy"), (1002, None, 1, ""), (1003, [], 1, ""), (1004, [0.0] * 24, 1, "")]
    rows += [(1005, [float("nan")] * 24, 1, ""), (1006, [None, 1.0], 1, ""), (1007, [1.0, 2.0], 1, ""), (1008, [2.0, 4.0], 1, "")]
    usable = {i: v for i, v, label, _ in rows if v and label and None not in v and all(x == x for x in v) and any(v)}
    labels = {r[0]: r[2] for r in rows}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    links = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b] and len(usable[a]) == len(usable[b]) and cosine(usable[a], usable[b]) >= 0.98]
    got = embedding_components(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, bucket string")).collect()
    want = smallest_reached(labels, links)
    assert len(links) > 300 and len(got) == len(rows)
    assert sum(r.n_links for r in got) >= 0.99 * 2 * len(links)
    assert sum(r.n_links for r in got) <= 2 * len(links)
    assert sum(r.component_id != want[r.vec_id] for r in got) <= 2
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_a_shorter_vector_takes_no_links_away(spark):
    pick = random.Random(7)
    base = [pick.gauss(0, 1) for _ in range(24)]
    rows = [(i, [x + pick.gauss(0, 0.001) for x in base], 1) for i in range(30)]
    rows += [(50, rows[0][1][:23], 1), (51, rows[1][1][:23], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_components(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert got == {i: (29, 0) for i in range(30)} | {50: (1, 50), 51: (1, 50)}


def test_empty_tables(spark):
    assert jaccard_components(spark.createDataFrame([], SCHEMA)).count() == 0
    assert embedding_components(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
