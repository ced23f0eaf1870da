"""Laws of the operators on small random tables with NULLs, repeats and ties."""

from __future__ import annotations

import collections

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright import add_row_number, dedupe_audit, deduplicate, dropped_duplicates, union_tables

# Few distinct values, so random rows repeat and tie often.
TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "A", " a", "b", "é", "é"]))
NUMBER = st.one_of(st.none(), st.integers(min_value=-2, max_value=3))
ROWS = st.lists(st.tuples(TEXT, NUMBER, TEXT), min_size=0, max_size=40)
SCHEMA = "k string, n int, v string"
SCHEMA_NAMES = ["k", "n", "v"]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("keys", [None, ["k"], ["k", "n"]])
@SETTINGS
@given(rows=ROWS)
def test_audit_is_the_input_with_one_kept_row_per_key(spark, keys, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    audit = dedupe_audit(df, keys, ["n"] if keys else None).collect()
    assert bag(r[:3] for r in audit) == bag(rows)
    kept = [r for r in audit if r["outcome"] == "kept"]
    positions = [SCHEMA_NAMES.index(c) for c in (keys or SCHEMA_NAMES)]

    def key_of(r):
        return tuple(r[i] for i in positions)

    assert len(kept) == len({key_of(r) for r in rows})
    assert len({key_of(r) for r in kept}) == len(kept)
    assert bag(r[:3] for r in kept) == bag(deduplicate(df, keys, ["n"] if keys else None).collect())
    dropped = bag(dropped_duplicates(df, keys, ["n"] if keys else None).collect())
    assert dropped + bag(r[:3] for r in kept) == bag(rows)


@SETTINGS
@given(rows=ROWS)
def test_dedupe_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = deduplicate(df, ["k"], ["n"])
    assert bag(deduplicate(once, ["k"], ["n"]).collect()) == bag(once.collect())


@SETTINGS
@given(rows=ROWS)
def test_numbering_agrees_with_one_global_window(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, SCHEMA)
    got = add_row_number(df, ["k", "n"], "i").collect()
    assert sorted(r["i"] for r in got) == list(range(1, len(rows) + 1))
    ref = df.withColumn("i", F.row_number().over(Window.orderBy("k", "n")))
    assert _spans(got) == _spans(ref.collect())


def _spans(rows):
    """Per (k, n) key, the first and last number given to its rows."""
    groups = _group([((r["k"], r["n"]), r["i"]) for r in rows])
    return {key: (min(v), max(v)) for key, v in groups.items()}


def _group(pairs):
    out = collections.defaultdict(list)
    for k, v in pairs:
        out[k].append(v)
    return out


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_union_size_is_the_sum(spark, left, right):
    a = spark.createDataFrame(left, SCHEMA)
    b = spark.createDataFrame(right, SCHEMA)
    assert union_tables(a, b, ["k", "n"], ["v", "n"]).count() == len(left) + len(right)
