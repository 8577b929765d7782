"""Conversation repair against a plain search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from leadlens.llm.conversation_repair import RepairAutomaton, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, copies int"


def cheapest(letters: str) -> tuple[int, str]:
    """The first goal that a search in order of (cost, edits) meets."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if len(edits) > 2 * len(letters) + 2 or not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role))
        if at < len(letters):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))
            if letters[at] != "-":
                extra = int(letters[at].isupper())
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + letters[at].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, roles + role))


def test_automaton_finds_the_cheapest_edits():
    pick, automaton = random.Random(4), RepairAutomaton()
    for _ in range(400):
        letters = "".join(pick.choices("suaSUA- ", k=pick.randint(0, 6)))
        assert automaton.repair(letters) == cheapest(letters), letters
    # Long conversations add no nodes, since equal costs ahead share them.
    before = len(automaton.nodes)
    automaton.repair("".join(pick.choices("suaSUA- ", k=20_000)))
    assert len(automaton.nodes) < before + 100


def plain_repair(rows: list[tuple]) -> tuple:
    seen, letters, counts = set(), "", {"-": 0, "d": 0, "t": 0}
    for _, role, text in rows:
        initial = role[:1] if role[:1] in ("s", "u", "a") else " "
        core = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        kind = "-" if not core else "d" if (role, text) in seen else "" if core[-1] in ".!?" else "t"
        seen.add((role, text))
        if kind:
            counts[kind] += 1
        letters += "-" if kind in ("-", "d") else initial.upper() if kind else initial
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, edits = cheapest(letters)
    out, queue = [], list(rows)
    for edit in edits:
        turn = queue.pop(0) if edit != "I" else None
        wanted = "assistant" if out and out[-1][0] == "u" else "user"
        if edit != "D":
            out.append(f"{turn[1]}:{turn[2]}" if edit == "K" else f"{wanted}:{turn[2] if turn else ''}")
    return gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_conversations_equal_a_plain_repair(spark):
    pick = random.Random(9)
    # Made-up turns: short texts that often repeat, gaps, unnumbered turns, unknown and missing roles.
    texts = ["Hello.", "How are you?", "Fine!", "cut off", " \t\n", "", None, "Ends. \x0b", "Über", "a\nb."]
    rows = []
    for conversation in range(150):
        turn = 0
        for _ in range(pick.randint(1, 6)):
            turn += pick.choice([1, 1, 1, 2, 5])
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conversation, turn, role, pick.choice(texts), None, 7))
            if pick.random() < 0.15:
                rows.append(rows[-1])
    rows += [(200, None, "user", "No number.", "x", 1), (200, 3, "assistant", "Yes.", "x", 1), (201, None, "user", "Only this.", "x", 1), (None, 1, "user", "Lost.", "x", 1)]
    named = spark.createDataFrame([(5,), (900,), (900,), (None,)], "conv_id int")
    result = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), named)
    got = {r[0]: tuple(r)[1:] for r in result.collect()}
    filled = lambda v: " " if v is None else v
    want = {900: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    for c in {r[0] for r in rows if r[0] is not None}:
        want[c] = plain_repair([(r[1], filled(r[2]), filled(r[3])) for r in rows if r[0] == c])
    assert got == want


def test_no_turns_at_all(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
