"""Operators that cut, count, score or encode texts."""

from __future__ import annotations

import os
import random
import textwrap

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.llm.bpe import encode_documents
from leadlens.llm.edited_counts import CountedText, _encoding, edited_token_counts
from leadlens.llm.fertility import judge_quality
from leadlens.llm.licences import HEADERS, licence_texts, scan_licences
from leadlens.llm.repeated_chunks import chunk_ends, without_repeated_chunks
from leadlens.llm.repeated_lines import without_repeated_lines
from leadlens.llm.source_mix import mix_sources
from leadlens.llm.toxicity import LexiconAutomaton, _is_quoted, toxicity_scores, without_toxic
from tests.llm.texts import SCHEMA, made_up_rows


def test_bpe_equals_the_tokenizer_library(spark):
    odd = ["<|endoftext|>hi<|startoftext|>", "İSTANBUL ΟΔΟΣ ß ﬁ", "it's IT'S 'veve 123 ½ ٣", "😀👍🏽 한국어", "a" * 300, "!" * 200]
    rows = made_up_rows(60) + [(900 + i, t, None, None, None, None, None) for i, t in enumerate(odd)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = encode_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    assert [r.ids for r in got] == want
    assert [r.decoded for r in got] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_edited_counts_equal_whole_counts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding: tiktoken.Encoding = _encoding(file.read())
    pick = random.Random(1)
    some = lambda n: "".join(pick.choices(["a", "bc", " ", "  ", "\n", "'s", "é", "12", "!", "漢", " the "], k=n))
    for _ in range(60):
        text = some(pick.choice([0, 1, 900]))
        counted = CountedText(text, encoding)
        for _ in range(8):
            at, length, new = pick.randint(0, len(text) + 3), pick.randint(0, 400), some(pick.randint(0, 300))
            counted.replace(at, length, new)
            text = text[:at] + new + text[at + length :]
            assert str(counted) == text and counted.tokens == len(encoding.encode_ordinary(text))
    docs = spark.createDataFrame(made_up_rows(40), SCHEMA)
    edits = spark.createDataFrame([(3, 1, 0, 3, "two"), (3, 2, 3, 0, " x"), (None, 1, 0, 0, "y"), (4, 1, None, None, None)], "doc_id bigint, step int, at int, length int, inserted string")
    got = {r.doc_id: r for r in edited_token_counts(docs, edits).collect()}
    assert got[3].tokens_after == len(encoding.encode_ordinary("two x")) and got[4].tokens_after == got[4].tokens_before


def test_repeated_lines_go_and_none_is_lost(spark):
    rows = made_up_rows(150)
    got = without_repeated_lines(spark.createDataFrame(rows, SCHEMA), 40, 10).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() >= {"key", "n", "lines_cut"}
    kept = {line for r in got for line in (r.text or "").split("\n")}
    assert all(line in kept for r in rows for line in (r[1] or "").split("\n") if line.strip())
    seen: dict[str, set] = {}
    for r in got:
        for line in (r.text or "").split("\n"):
            if len(line.split()) >= 50:
                seen.setdefault(line, set()).add(r.doc_id)
    assert all(len(docs) == 1 for docs in seen.values())
    assert sum(r.lines_cut > 0 for r in got) > 10


def test_repeated_chunks(spark):
    pick = random.Random(8)
    text = lambda n: " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))
    passage = text(55)
    rows = [(1, text(90) + passage + text(30)), (2, text(80)), (3, text(33) + "é" + passage + text(40)), (4, None), (5, ""), (6, "x" * 5000), (None, passage)]
    got = {r.doc_id: r for r in without_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert set(got) == {3, 6}  # 6 repeats itself
    assert got[3].repeats[0].first_doc_ids == [1] and len(got[3].text) < len(rows[2][1]) - 200
    data = np.frombuffer(("é漢" * 900).encode(), np.uint8)
    assert np.diff(chunk_ends(data), prepend=0).max() <= 260 and chunk_ends(data)[-1] == len(data)


def test_common_phrases_in_a_row_are_no_repeat(spark):
    pick = random.Random(9)
    text = lambda n: "".join("".join(pick.choices("abcdefghij", k=6)) + " " for _ in range(n))
    sample = text(90)
    end = int(chunk_ends(np.frombuffer(sample.encode(), np.uint8))[9])
    ending = sample[end - 32 : end]  # a chunk ends behind it wherever it stands
    phrases = [text(4) + ending for _ in range(8)]  # with the ending before it, each is short of 96 bytes
    rows = [(i, text(9) + ending + p + text(9)) for i, p in enumerate(phrases)]
    rows += [(50, text(9) + ending + "".join(phrases)), (60, text(9) + ending + "".join(phrases[2:6]))]
    got = {r.doc_id: r for r in without_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.repeats}
    assert set(got) == {60} and 50 in got[60].repeats[0].first_doc_ids
    assert len(got[60].text) <= len(rows[-1][1]) - len("".join(phrases[2:6]))


def test_toxicity_of_held_out_documents(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("aeioubdgklmnprst", k=pick.randint(2, 9)))
    insults = ["idiot", "moron", "vexquarl", "vexquand"]  # the last two are made up, with one stem
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        words = [word() for _ in range(40)] + (pick.choices(insults, k=2) if toxic else [])
        pick.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(900, None), (901, ""), (902, 'The paper quoted the word "idiot" twice.'), (903, "You are an idi0t, a worthles fool."), (None, "x")]
    docs, marks = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, marks).collect()}
    wrong = [i for i, toxic in labels if got[i].held_out and got[i].predicted != toxic]
    assert len(wrong) <= 3 and len(got) == len(rows)
    assert got[900].predicted == got[901].predicted == 0 and got[902].score < got[903].score
    kept = {r.doc_id for r in without_toxic(docs, marks).collect()}
    assert kept == {i for i, r in got.items() if not r.predicted}
    assert toxicity_scores(docs, marks.limit(0)).count() == len(rows)


def test_quality_counts_and_verdicts(spark):
    rows = made_up_rows(80)
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[6].n_words == 3000 and by_id[6].n_repeat_words == 3000 and by_id[6].base_failed
    assert all(by_id[t[0]].n_words == len((t[1] or "").replace("\x1f", "x").split()) for t in rows if t[0] is not None)
    assert not any(r.kept and r.base_failed for r in got)


def test_source_shares(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 < 9, "small").alias("source"), F.lit(1).alias("copies")
    )
    got = {r.source: r["count"] for r in mix_sources(docs, {"big": 1, "small": 3}).groupBy("source").count().collect()}
    assert None not in got and abs(got["big"] / 10_000 - 1) < 0.05 and abs(got["small"] / 30_000 - 1) < 0.05
    tempered = {r.source: r["count"] for r in mix_sources(docs).groupBy("source").count().collect()}
    assert abs(tempered["big"] / tempered["small"] / 8**0.5 - 1) < 0.1 and None in tempered
    assert mix_sources(docs.limit(0)).columns == docs.columns and mix_sources(docs.limit(0)).count() == 0


def test_licences_by_notice_and_folder(spark):
    files = [
        ("a/LICENSE", 1, "Released under the MIT License."),
        ("a/b/c/code.py", 2, "x = 1"),
        ("a/b/LICENSE.txt", 3, "title\nLicensed under the Apache License, Version 2.0."),
        ("a/b/own.py", 4, "# This work is licensed under the GNU General Public License, version 3.\nx"),
        ("a/top.py", 5, None),
        ("z/none.py", 6, "We have permission to speak of many other things here."),
        (None, 7, "Released under the MIT License."),
    ]
    got = {r.doc_id: (r.licence, r.origin, r.folder) for r in scan_licences(spark.createDataFrame(files, "path string, doc_id int, text string")).collect()}
    assert got == {
        1: ("MIT", "own", None), 2: ("Apache-2.0", "folder", "a/b"), 3: ("Apache-2.0", "own", None), 4: ("GPL-3.0", "own", None),
        5: ("MIT", "folder", "a"), 6: (None, "none", None), 7: (None, "none", None),
    }


def test_standard_headers_and_licence_files(spark):
    # Copyright holders and code are made up for the test.
    header = lambda text, mark: "\n".join(f"{mark} {line}" for line in ["Copyright 2019 A. Holder", "", *textwrap.wrap(text, 61)])
    files = [(f"h{k}/code.c", name, f"{header(text, mark)}\n\nint x = {k};\n") for k, (name, text) in enumerate(HEADERS) for mark in ["#"]]
    files += [(f"s{k}/code.c", name, f"/*\n{header(text, ' *')}\n */\nint y = {k};\nint z;") for k, (name, text) in enumerate(HEADERS)]
    texts = licence_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MIT", "MPL-2.0"} <= {name for name, _ in texts}
    for k, (name, text) in enumerate(texts):
        joined = "\n\n".join(textwrap.fill(p, 100) for p in text.replace("<year> <copyright holders>", "2021 B. Holder").split("\n\n"))
        files += [(f"t{k}/LICENSE", name, joined), (f"o{k}/COPYING", name, text[: len(text) * 4 // 5]), (f"t{k}/src/code.c", name, "int main;")]
    old = HEADERS[0][1].replace("If not, see <https://www.gnu.org/licenses/>.", "If not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
    files += [("old.c", "GPL-2.0", header(old, "//")), ("prose.txt", None, "The licence to print money.\n\nNo permission was given, and copyright is a long story."), ("empty/LICENSE", None, "")]
    files += [("opening/COPYING", "GPL-3.0", dict(texts)["GPL-3.0"][:1500])]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, doc_id string, text string")).collect()}
    assert {path: got[path] for path, _, _ in files} == {path: name for path, name, _ in files}


def test_columns_named_as_the_operators_own_come_back(spark):
    names = "text_id cuts cut_doc cut_text kept_lines lines_cut row parts steps mix_source row_id copies copy place weight".split()
    rows = made_up_rows(60)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    cut = without_repeated_lines(docs, counted="gone")
    assert cut.columns == [*docs.columns, "gone"]
    mixed = mix_sources(docs, {"a": 1, "b": 1})
    for result in (cut, mixed):
        got = result.where("doc_id is not null").collect()
        assert got and all(r[name] == f"{name}{r.doc_id}" for r in got for name in names)


def test_terms_of_many_letters_and_apostrophes(spark):
    # Made-up terms over 600 letters of several scripts: each is found, also the last ones.
    letters = [chr(c) for c in [*range(0x4E00, 0x4E00 + 500), *range(0xAC00, 0xAC00 + 100)]]
    terms = {"".join(letters[k : k + 6]): 5.0 for k in range(0, 600, 6)}
    automaton = LexiconAutomaton({}, terms)
    found = automaton.hits(" ".join(terms))[2] // 2
    assert sorted(found.tolist()) == list(range(100))
    plain = "You are an idiot, that is clear"
    assert not _is_quoted("You’re an idiot, that’s clear", 10, 15) and not _is_quoted(plain, 11, 16)
    assert _is_quoted("They wrote ‘an idiot’ there", 15, 20) and _is_quoted("so “idiot” it’s", 4, 9)
