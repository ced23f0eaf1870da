"""Repair conversations so that user and assistant take turns, with the fewest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns can be kept (K, free), given another role (R,
2), deleted (D, 3) or inserted without text (I, 2). Blank and repeated turns must
go; a turn cut off in mid-sentence costs 1 if it stays. Of equally cheap repairs
the one whose letters come first in ASCII order is taken.

The edits are found by divide and conquer. Only the last role matters for what
may follow, so four costs describe the way to a turn, and four the way from it.
Both meet in the middle of the conversation; the state where they add up to the
least, and whose letters so far come first, splits the problem in two. Costs take
a fixed space whatever the length.

A long conversation lies in several tasks' rows. Each task sums up its segment,
the segments' states are chosen the same way, and each segment is then repaired
by itself.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.llm.words import whole_groups
from tablewright.plans.tables import saved

#: What has come last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT_ROLES = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: What is inserted after the last turn to end with an assistant's, if there is any turn.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NEVER = 1 << 60
_TOGETHER = 1 << 14

#: Letters of turns: the role's first letter or x, upper case if the text is cut off, d if the turn must go.
KINDS = "suaxSUAXd"
BLANK = r"\A[\x20\x09-\x0D]*\z"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"


def _moves(kind: str) -> list[list[tuple[int, str]]]:
    """Cost and letters of the best way to take one turn, from each state to each state."""
    best = [[(NEVER, "")] * 4 for _ in STATES]
    for first in STATES:
        at, before = first, ""
        for _ in range(3):
            ways = [(at, "D")]
            if kind != "d":
                ways += [(STATE_OF[r], "R") for r in NEXT_ROLES[at] if r != "s"]
                ways += [(STATE_OF[r], "K") for r in NEXT_ROLES[at] if r == kind.lower()]
            for last, edit in ways:
                cost = len(before) * COSTS["I"] + COSTS[edit] + (kind.isupper() and edit != "D")
                best[first][last] = min(best[first][last], (cost, before + edit))
            at, before = (ASSISTANT if at == USER else USER), before + "I"
    return best


MOVES = {kind: _moves(kind) for kind in KINDS}


def ways_from(kinds: str, first: int) -> tuple[list[int], list[int]]:
    """The cost of reaching each state after all turns, and which state's letters come first.

    After equally many turns no way's letters begin another's, so their order holds whatever follows.
    """
    costs, order = [NEVER] * 4, [0] * 4
    costs[first] = 0
    for kind in kinds:
        moves = MOVES[kind]
        found = [min((costs[q] + moves[q][to][0], order[q], moves[q][to][1]) for q in STATES) for to in STATES]
        costs = [min(NEVER, cost) for cost, *_ in found]
        for place, to in enumerate(sorted(STATES, key=lambda to: found[to][1:])):
            order[to] = place
    return costs, order


def costs_to(kinds: str, last: list[int]) -> list[int]:
    """The cost from each state over all turns, with the cost of each state after them given."""
    for kind in reversed(kinds):
        moves = MOVES[kind]
        last = [min(moves[q][to][0] + last[to] for to in STATES) for q in STATES]
    return last


def _crossing(costs: list[int], order: list[int], rest: list[int]) -> int:
    return min(STATES, key=lambda q: (costs[q] + rest[q], order[q]))


@lru_cache(maxsize=1 << 14)
def _edits(kinds: str, first: int, last: int) -> str:
    if len(kinds) < 2:
        return MOVES[kinds][first][last][1] if kinds else ""
    half = len(kinds) // 2
    after = [0 if q == last else NEVER for q in STATES]
    middle = _crossing(*ways_from(kinds[:half], first), costs_to(kinds[half:], after))
    return _edits(kinds[:half], first, middle) + _edits(kinds[half:], middle, last)


def cheapest_edits(kinds: str, first: int = START, last: int | None = None) -> str:
    """Letters of the edits from state `first` to `last`, or to a proper end if that is None."""
    if last is not None:
        return _edits(kinds, first, last)
    last = _crossing(*ways_from(kinds, first), [COSTS["I"] * len(ENDINGS[q]) for q in STATES])
    return _edits(kinds, first, last) + ENDINGS[last]


def segment_states(segments: list[tuple[list[list[int]], list[list[int]]]]) -> list[int]:
    """The states between a conversation's segments, given costs and order from each state over each of them."""
    rest = [[COSTS["I"] * len(ENDINGS[q]) for q in STATES]]
    for costs, _ in reversed(segments):
        rest.append([min(costs[q][to] + rest[-1][to] for to in STATES) for q in STATES])
    states = [START]
    for (costs, order), after in zip(segments, reversed(rest[:-1])):
        states.append(_crossing(costs[states[-1]], order[states[-1]], after))
    return states


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, str]]:
    for table in whole_groups(batches, "segment", _TOGETHER):
        table = table.combine_chunks()
        segment = table.column("segment").to_numpy()
        edges = [0, *(np.flatnonzero(segment[1:] != segment[:-1]) + 1), len(segment)]
        kinds = "".join(table.column("kind").to_pylist())
        for first, last in zip(edges, edges[1:]):
            yield table.slice(first, last - first), kinds[first:last]


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, kinds in _segments(batches):
        ways = [ways_from(kinds, q) for q in STATES]
        known = [table.column(c).slice(0, 1).combine_chunks() for c in ("conversation", "part", "segment")]
        sums = [pa.array([[w[i] for w in ways]], pa.list_(pa.list_(pa.int64()))) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*known, *sums], ["conversation", "part", "segment", "costs", "orders"])


def _repair(states: dict[int, tuple[int, int | None]]):
    """`states` has where a conversation's segment starts and ends, if it has several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, kinds in _segments(batches):
            at, last = states.get(table.column("segment")[0].as_py(), (START, None))
            edits = cheapest_edits(kinds, at, last)
            rows, roles, row = [], [], 0
            for edit in edits:
                rows.append(None if edit == "I" else row)
                role = kinds[row].lower() if edit == "K" else "a" if at == USER else "u"
                roles.append({"K": None, "D": None}.get(edit, "assistant" if role == "a" else "user"))
                at = at if edit == "D" else STATE_OF[role]
                row += edit != "I"
            # Inserted turns stand at the place of the turn that follows, or of the last one.
            place = np.minimum(np.cumsum([r is not None for r in rows]) - [r is not None for r in rows], len(kinds) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(edits), table.column("conversation")[0].as_py())),
                    table.column("place").take(pa.array(place)).combine_chunks(),
                    pa.array(np.arange(len(edits))),
                    table.column("row").take(pa.array(rows, pa.int64())).combine_chunks(),
                    pa.array(list(edits)),
                    pa.array(roles, pa.string()),
                ],
                ["conversation", "place", "step", "edited", "edit", "new_role"],
            )

    return run


def _turns(turns: DataFrame, names: list[str]) -> DataFrame:
    conversation, turn, role, text = (col(n) for n in names)
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    rows = turns.select(conversation.alias("conv"), turn.cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return saved(
        rows.select(
            F.xxhash64("conv").alias("conversation"),
            "*",
            F.xxhash64("role", "text").alias("content"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "conversation-turns",
    )


def _in_order(rows: DataFrame) -> DataFrame:
    """Each turn's fault and kind, with its place; a long conversation is cut into parts."""
    copies = rows.groupBy("conversation", "content").agg(F.min(F.struct("turn", "row")).alias("first"), F.count("*").alias("n"))
    copies = copies.where("n > 1").select(F.col("conversation").alias("c"), F.col("content").alias("d"), "first.row")
    copies = copies.withColumnRenamed("row", "first_row")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = (
        F.when(F.col("text").rlike(BLANK), "blank")
        .when(F.col("row") != F.col("first_row"), "duplicate")
        .when(~F.col("text").rlike(COMPLETE), "truncated")
    )
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper("initial"))
    light = (
        rows.join(copies, (F.col("conversation") == F.col("c")) & (F.col("content") == F.col("d")), "left")
        .select("conversation", "turn", "content", "row", initial.alias("initial"), fault.alias("fault"))
        .withColumn("kind", F.coalesce(kind, "initial"))
        .orderBy("conversation", "turn", "content", "row")
        .select("*", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("part"))
    )
    return saved(light.withColumn("segment", F.xxhash64("conversation", "part")), "conversation-order")


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """All turns in order, with their faults and what the cheapest repair does with them.

    Turns are ordered by number, those without one first; equal turns stand
    together. Returns `conversation` (a hash), `conv`, `place` and `step` (the
    order), `edit` (K, R, D or I), `fault` (blank, duplicate, truncated or null),
    `turn`, `initial` (of the role before, x if it is no known one), `role` and
    `text`. Inserted turns have neither number nor text. A missing role or text is
    taken as empty, rows without a conversation form one, and an empty table gives
    no rows. Other columns play no part.
    """
    rows = _turns(turns, [conv_col, turn_col, role_col, text_col])
    order = _in_order(rows)
    parts = order.groupBy("conversation").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    dealt = order.select("segment", "conversation", "part", "place", "row", "kind")
    cut = dealt.join(parts.select("conversation"), "conversation", "left_semi")
    lists = "costs array<array<long>>, orders array<array<long>>"
    # There are at most two such segments for each part of the sorted table.
    found = (
        cut.select(dealt.columns)
        .repartition("segment")
        .sortWithinPartitions("segment", "place")
        .mapInArrow(_sum_up, f"conversation long, part int, segment long, {lists}")
        .orderBy("part")
        .collect()
    )
    pieces = defaultdict(list)
    for piece in found:
        pieces[piece["conversation"]].append(piece)
    states: dict[int, tuple[int, int | None]] = {}
    for own in pieces.values():
        between = segment_states([(p["costs"], p["orders"]) for p in own])
        ends = [*between[1:-1], None]
        states |= {p["segment"]: pair for p, pair in zip(own, zip(between, ends))}

    edits = saved(
        dealt.repartition("segment")
        .sortWithinPartitions("segment", "place")
        .mapInArrow(_repair(states), "conversation long, place long, step long, edited long, edit string, new_role string"),
        "conversation-edits",
    )
    texts = rows.select("row", "role", "text")
    faults = order.select(F.col("row").alias("of_row"), "turn", "initial", "fault")
    names = rows.groupBy("conversation").agg(F.first("conv").alias("conv"))
    # Inserted turns have no row of their own; different keys without a match spread them over tasks.
    source = F.coalesce("edited", -1 - F.col("place"))
    return (
        edits.join(texts, source == F.col("row"), "left")
        .join(faults, source == F.col("of_row"), "left")
        .join(names, "conversation")
        .select(
            "conversation", "conv", "place", "step", "edit", "fault", "turn", "initial",
            F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
    )


FAULTS = ["blank", "duplicate", "truncated"]
_COUNTS = ["gaps", *FAULTS, "illegal", "cost"]


class _Report:
    """Figures of one conversation, whose turns are added in order."""

    def __init__(self, conversation: int):
        self.conversation, self.audit, self.hash = conversation, [], hashlib.sha256()
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.turn = self.initial = None
        self.empty = True

    def add(self, edit: str, fault: str | None, turn: int | None, initial: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COSTS[edit] + (fault == "truncated" and edit != "D")
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.turn:
            self.counts["gaps"] += 0 if self.turn is None else turn - self.turn - 1
            self.turn = turn
        if initial:
            self.counts["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        if edit != "D":
            self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> dict:
        return {"conversation": self.conversation, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("conversation", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )
    current = None
    for batch in batches:
        done = []
        for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conversation != conversation:
                done += [current.row()] if current else []
                current = _Report(conversation)
            current.add(*turn)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def report_repairs(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each id in `conversations` (one column) with its faults and its repair.

    `repaired` comes from `repair_conversations`. `gaps` counts missing turn
    numbers, `illegal` neighbours that cannot follow each other, `audit` has the
    letters of the edits. A conversation is read turn by turn, never held as a
    whole. An id without turns has zeros and the digest of an empty text.
    """
    (name,) = conversations.columns
    columns = ["conversation", "edit", "fault", "turn", "initial", "role", "text"]
    figures = (
        repaired.repartition("conversation")
        .sortWithinPartitions("conversation", "place", "step")
        .select(columns)
        .mapInArrow(_report, f"conversation long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string")
    )
    ids = conversations.distinct().withColumn("of", F.xxhash64(col(name)))

    def known(column: str, missing: Column) -> Column:
        return F.coalesce(column, missing).alias(column)

    return ids.join(figures, F.col("of") == F.col("conversation"), "left").select(
        col(name), *[known(c, F.lit(0)) for c in _COUNTS], known("audit", F.lit("")), known("repaired_sha256", F.sha2(F.lit(""), 256))
    )
