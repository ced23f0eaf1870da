"""Range joins, the last earlier row, near-equal texts, compared deliveries, keys,
running profiles and fair previews, each against a plain Python version."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tablewright.operators.changes import compare_by_key
from tablewright.operators.filtering import preview_per_group
from tablewright.operators.matching import within_one_edit
from tablewright.operators.ranges import last_before, range_join


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", [1.0, 1e-3, 1e12])
def test_range_join_equals_comparing_all_pairs(spark, scale):
    rng = random.Random(5)
    points = [(i, rng.uniform(-50, 50) * scale) for i in range(150)] + [(900, None), (901, 0.0), (901, 0.0)]
    ranges = [(i, a * scale, (a + rng.choice([0, 0.5, 3, 40, 1e6])) * scale) for i, a in enumerate(rng.uniform(-60, 50) for _ in range(60))]
    ranges += [(100, 0.0, 0.0), (101, 5.0, -5.0), (102, None, 3.0), (103, float("-inf"), float("inf")), (103, 0.0, 0.0)]
    left = spark.createDataFrame(points, "p long, v double")
    right = spark.createDataFrame(ranges, "r long, low double, high double")
    joined = range_join(left, right, "v", "low", "high", ["p"], ["r"])
    known = [(r, a, b) for r, a, b in ranges if a is not None]
    assert bag(joined) == Counter((p, r) for p, v in points if v is not None for r, a, b in known if a <= v <= b)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_range_join_on_times_and_equal_columns(spark):
    start = dt.datetime(2024, 2, 28, 23, 59, 59, 999_999)
    times = [(k, start + dt.timedelta(microseconds=m)) for k in "ab" for m in (0, 1, 3_600_000_000, 10**13)]
    left = spark.createDataFrame(times, "k string, t timestamp_ntz")
    right = spark.createDataFrame([("a", start, start + dt.timedelta(hours=1))], "k string, low timestamp_ntz, high timestamp_ntz")
    assert bag(range_join(left, right, "t", "low", "high", equal=[("k", "k")]).select("t1_t")) == Counter((t,) for _, t in times[:3])
    assert range_join(left, right.limit(0), "t", "low", "high").count() == 0


def test_last_before_equals_a_search_through_all_rows(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)

    def rows(n, offset):
        # Key 1 holds most rows; few different times make ties.
        return [
            (offset + i, rng.choice([1, 1, 1, 1, 2, None]), None if i % 19 == 7 else start + dt.timedelta(hours=6 * rng.randrange(40)))
            for i in range(n)
        ]

    asking, answers = rows(120, 0), rows(80, 500)
    left = spark.createDataFrame(asking, "n long, k long, t timestamp_ntz")
    right = spark.createDataFrame(answers, "m long, k long, t timestamp_ntz")
    got = last_before(left, right, ["k"], "t", ["m"]).select("n", "last.t", "last.m")
    want = []
    for n, k, t in asking:
        earlier = [(u, m) for m, other, u in answers if None not in (k, t, u) and other == k and u < t]
        want.append((n, *max(earlier, default=(None, None))))
    assert bag(got) == Counter(want)


def test_within_one_edit_finds_every_mistake(spark):
    words = ["", None, "a", "ab", "ba", "abc", "abcd", "axc", "ac", "bbc", "été", "ete", "éte", "😀a", "😀", "aaaa", "aaa"]

    def near(a, b):
        if a == b:
            return 0
        shorter, longer = sorted((a, b), key=len)
        cut = [longer[:i] + longer[i + 1 :] for i in range(len(longer))]
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return 1 if shorter in cut or replaced else None

    left, right = (spark.createDataFrame([(w,) for w in some], "w string") for some in (words + ["abc"], words[::-1]))
    known = [w for w in words if w]
    want = {(a, b, near(a, b)) for a in known for b in known if near(a, b) is not None}
    assert bag(within_one_edit(left, right)) == Counter(want)


def test_compared_deliveries(spark):
    before = [(i, "x", i % 7) for i in range(2000)] + [(None, "n", 1), (5000, None, None), (5001, "", 0)]
    after = [(i, "x", i % 7) for i in range(3, 2000) if i != 50] + [(None, "n", 2), (5000, None, None), (5001, None, 0), (50, "y", 9), (7000, None, None)]
    tables = [spark.createDataFrame(rows, "group long, a string, b long") for rows in (before, after)]
    got = {tuple(r) for r in compare_by_key(*tables, "group").collect()}
    assert got == {
        *((i, "removed", None) for i in range(3)), (None, "changed", "b"), (5001, "changed", "a"), (50, "changed", "a,b"), (7000, "added", None),
    }
    assert compare_by_key(tables[0], tables[0], "group").count() == 0


def test_preview_per_group_is_fair_and_repeatable(spark):
    # Group 'big' has one row 300 times and 100 others; a third of its preview should be of the latter's kind.
    rows = [("big", 0)] * 300 + [("big", i) for i in range(1, 101)] + [(None, i) for i in range(5)] + [("small", 7)] * 3
    df = spark.createDataFrame(rows, "g string, v long")
    got = bag(preview_per_group(df, "g", 20))
    assert got == bag(preview_per_group(df.repartition(7, "v").orderBy(F.desc("v")), "g", 20))
    assert Counter(g for g, _ in got.elements()) == {"big": 20, None: 5, "small": 3}
    assert not got - Counter(rows)
    many = spark.range(400).select(F.col("id").alias("g")).join(spark.createDataFrame([(min(0, 60 - i) and i,) for i in range(80)], "v long"))
    shares = preview_per_group(many, "g", 20).agg(F.avg((F.col("v") == 0).cast("int"))).first()[0]
    assert shares == pytest.approx(61 / 80, abs=0.03)
