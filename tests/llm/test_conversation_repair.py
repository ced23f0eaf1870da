"""Conversation repair against a search that keeps every state's best way as a whole."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.conversation_repair import (
    COSTS, KINDS, STATES, cheapest_edits, repair_conversations, report_repairs, segment_states, ways_from,
)


def best_repair(kinds: str) -> tuple[int, str]:
    """Cost and letters of the best repair; a way is known by the roles it has made."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insert(ways):
        for _ in range(3):
            for last, (cost, letters) in list(ways.items()):
                role = "a" if last == "u" else "u"
                ways[role] = min(ways.get(role, (999, "")), (cost + 2, letters + "I"))
        return ways

    ways = {"": (0, "")}
    for kind in kinds:
        found = {}
        for last, (cost, letters) in insert(dict(ways)).items():
            options = [(last, cost + 3, "D")]
            if kind != "d":
                cut = kind.isupper()
                options += [(r, cost + cut, "K") for r in follows[last] if r == kind.lower()]
                options += [(r, cost + 2 + cut, "R") for r in follows[last] if r != "s"]
            for role, total, letter in options:
                found[role] = min(found.get(role, (999, "")), (total, letters + letter))
        ways = found
    return min(v for k, v in insert(ways).items() if k in ("", "a"))


def cost_of(kinds: str, edits: str) -> int:
    turns = iter(kinds)
    return sum(COSTS[e] + (e != "I" and next(turns).isupper() and e != "D") for e in edits)


@settings(max_examples=400)
@given(st.text(KINDS, max_size=12))
def test_edits_are_the_cheapest_and_come_first(kinds):
    edits = cheapest_edits(kinds)
    assert (cost_of(kinds, edits), edits) == best_repair(kinds)


@settings(max_examples=200)
@given(st.lists(st.text(KINDS, min_size=1, max_size=5), min_size=2, max_size=5))
def test_a_conversation_cut_into_segments_gets_the_same_edits(segments):
    ways = [[ways_from(kinds, q) for q in STATES] for kinds in segments]
    between = segment_states([([c for c, _ in w], [o for _, o in w]) for w in ways])
    edits = [cheapest_edits(k, a, b) for k, a, b in zip(segments, between, [*between[1:-1], None])]
    assert "".join(edits) == cheapest_edits("".join(segments))


#: Turns made up for the test, some of them broken on purpose.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
    (1, 5, "user", "And then"), (2, None, None, None), (3, 1, "assistant", "Only me."), (None, 1, "user", "Lost?"),
]


def test_report_of_small_conversations(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, edit string")
    repaired = repair_conversations(turns)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, None)], "conv_id long")
    rows = {r["conv_id"]: tuple(r)[1:-1] for r in report_repairs(repaired, ids).collect()}
    assert rows[1] == (2, 0, 1, 1, 1, 6, "KKKDD")
    assert rows[2] == (0, 1, 0, 0, 0, 3, "D")
    assert rows[3] == (0, 0, 0, 0, 0, 2, "IK")
    assert rows[4] == (0, 0, 0, 0, 0, 0, "")
    assert rows[None] == (0, 0, 0, 0, 0, 2, "KI")
    shown = {c: "".join(r["role"][0] for r in repaired.where(f"conv <=> {c} and edit <> 'D'").orderBy("place", "step").collect()) for c in (1, 3)}
    assert all(re.fullmatch("s?(ua)+", s) for s in shown.values())


def test_a_long_conversation_over_many_partitions(spark):
    # Made-up turns: one conversation holds nearly all rows, with every seventh turn given to the wrong side.
    roles = ["user" if i % 2 == (i % 7 == 0) else "assistant" for i in range(3000)]
    rows = [(7, i, r, f"Turn {i}.") for i, r in enumerate(roles)] + [(8, 0, "user", "Alone.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = report_repairs(repair_conversations(turns), turns.select("conv_id")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {r["conv_id"]: r["audit"] for r in report} == {7: cheapest_edits("".join(r[0] for r in roles)), 8: "KI"}


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
