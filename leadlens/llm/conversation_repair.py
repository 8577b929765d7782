"""Repair of chat transcripts: the cheapest edits that make a conversation alternate between user and assistant.

Each turn becomes one letter for its role and fault. All conversations share an automaton that reads these
letters from the end: rows after which the same edits remain to be done are one node. For every node and every
state of the role grammar, the cheapest way on is worked out once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import written

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# Role initials must read s?(ua)+ or nothing. States: start, after s, after u, after a.
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_MADE = ("u", "u", "a", "u")  # the role that a new or changed turn takes in each state
_ROLES = {"u": "user", "a": "assistant"}
_MUST_GO = "-"

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
PLAN = ", ".join(["conv_id bigint", *(f"{c} bigint" for c in COUNTS), "audit string"])


class RepairAutomaton:
    """The cheapest edits for letters read from the end.

    A letter is a role initial, in upper case if the turn is truncated, or '-' if it must go. A node holds, for each
    grammar state, the cost to go (less the least of the four) and the next edits with the state they lead to.
    Suffixes with the same costs ahead share their nodes, so there are few of them.
    """

    def __init__(self) -> None:
        self.nodes: dict[tuple, tuple] = {}
        self.end = self._with_inserts([(0, "", 0), None, None, (0, "", 3)])

    @staticmethod
    def _with_inserts(options: list) -> tuple:
        """The best way on from each state, if turns may be inserted first. Equal costs take the least letter."""
        for _ in range(3):
            for state, role in enumerate(_MADE):
                after = options[_KEPT[state][role]]
                if after:
                    inserted = (after[0] + INSERT, "I" + after[1], after[2])
                    options[state] = min(filter(None, (options[state], inserted)), key=lambda o: (o[0], o[1][:1]))
        least = min(o[0] for o in options)
        return least, tuple(o[0] - least for o in options), tuple(o[1:] for o in options)

    def _node(self, letter: str, ahead: tuple[int, ...]) -> tuple:
        options = []
        for state in range(4):
            ways = [(DELETE + ahead[state], "D", state)]
            if letter != _MUST_GO:
                fault = TRUNCATED * letter.isupper()
                kept, made = _KEPT[state].get(letter.lower()), _KEPT[state][_MADE[state]]
                ways.append((REROLE + fault + ahead[made], "R", made))
                if kept is not None:
                    ways.append((KEEP + fault + ahead[kept], "K", kept))
            options.append(min(ways))
        return self._with_inserts(options)

    def repair(self, letters: str) -> tuple[int, str]:
        """The least cost and its edits: K keep, R change the role, D delete, I insert; of equal ones the ASCII-least."""
        cost, ahead, steps = self.end
        path = [steps]
        for letter in reversed(letters):
            key = (letter, ahead)
            if key not in self.nodes:
                self.nodes[key] = self._node(*key)
            least, ahead, steps = self.nodes[key]
            cost += least
            path.append(steps)
        edits, state = [], 0
        for steps in reversed(path):
            made, state = steps[state]
            edits.append(made)
        return cost + ahead[0], "".join(edits)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from turns in order."""
    automaton = RepairAutomaton()
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
    conversation, out = None, []

    def close() -> None:
        if conversation is not None:
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            cost, audit = automaton.repair("".join(letters))
            out.append((conversation, gaps, *faults, illegal, cost, audit))

    for batch in batches:
        for key, turn, initial, fault, is_first, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if key != conversation:
                close()
                conversation, turns, letters, faults, illegal, before = key, None, [], [0, 0, 0], 0, None
            if turn is not None:
                turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            illegal += (copies - 1) * (initial + initial not in ("su", "ua", "au"))
            before = initial
            if fault == "blank":
                letters.append(_MUST_GO * copies)
                faults[0] += copies
                continue
            repeats = copies - is_first
            faults[1] += repeats
            faults[2] += is_first and fault == "truncated"
            letters.append((initial.upper() if fault == "truncated" else initial) * is_first + _MUST_GO * repeats)
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)
            out.clear()
    close()
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each repaired conversation, from its edits followed by its turns in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    conversation, out = None, []

    def write(role: str, text: str) -> None:
        nonlocal state, started
        digest.update(f"{chr(10) * started}{role}:{text}".encode())
        started, state = True, _KEPT[state][role[:1]]

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            write(_ROLES[_MADE[state]], "")
            at += 1

    for batch in batches:
        for key, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                if conversation is not None:
                    insert()
                    out.append({"conv_id": conversation, "repaired_sha256": digest.hexdigest()})
                conversation, edits, at, state, started, digest = key, audit, 0, 0, False, hashlib.sha256()
                continue
            insert()
            if edits[at] != "D":
                write(_ROLES[_MADE[state]] if edits[at] == "R" else role, text)
            at += 1
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if conversation is not None:
        insert()
        out.append({"conv_id": conversation, "repaired_sha256": digest.hexdigest()})
    yield pa.RecordBatch.from_pylist(out, schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and the SHA-256 of the repaired text.

    A turn's first fault counts: blank (white space only), duplicate (role and text seen earlier in the
    conversation) or truncated (the last character that is no white space is none of ``.!?``). ``gaps`` counts missing
    turn numbers and ``illegal`` neighbouring roles other than system-user, user-assistant and assistant-user.

    Keeping a turn costs 0, changing its role 2, deleting it 3, inserting an empty one 2. Blank and duplicate turns
    must go; a truncated turn that stays adds 1. ``audit`` lists the edits (K, R, D, I) of the cheapest repair. The
    repaired text has one line ``role:text`` for each turn.

    Turns come in order of ``turn``, those without a number first; equal numbers in order of role and text digest.
    A null role or text counts as one space. Rows without conv_id take no part. ``conversations`` names
    further conv_ids that get a row even if they have no turns. Only conv_id, turn, role and text are used.
    Texts are streamed, so that a conversation may have any length.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    rows = rows.withColumn("digest", F.xxhash64("role", "text"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise(" ")
    # Equal turns become one row with their number; the texts stay behind.
    kinds = rows.groupBy("conv_id", "turn", "role", "digest", initial.alias("initial"), fault.alias("fault")).agg(F.count("*").alias("copies"))
    kinds = written(kinds, "turn-kinds")
    earliest = kinds.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("earliest"))
    kinds = kinds.join(earliest, ["conv_id", "digest"]).withColumn("is_first", F.struct("turn").eqNullSafe(F.col("earliest")).cast("int"))
    kinds = kinds.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    plans = kinds.select("conv_id", "turn", "initial", "fault", "is_first", "copies").mapInArrow(_plans, PLAN)
    plans = written(plans, "repair-plans")

    steps = plans.select("conv_id", "audit", *(F.lit(None).alias(c) for c in ("turn", "role", "digest", "text")))
    steps = steps.union(rows.select("conv_id", F.lit(None), "turn", "role", "digest", "text"))
    steps = steps.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    repaired = plans.join(steps.mapInArrow(_digests, "conv_id bigint, repaired_sha256 string"), "conv_id")
    if conversations is None:
        return repaired
    everything = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).union(plans.select("conv_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    filled = [F.coalesce(c, empty.get(c, F.lit(0).cast("bigint"))).alias(c) for c in repaired.columns[1:]]
    return everything.join(repaired, "conv_id", "left").select("conv_id", *filled)
