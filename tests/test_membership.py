"""Telling rows with listed keys without a join."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.operators import membership
from tablewright.operators.membership import rows_maybe_listed, rows_not_listed
from tablewright.plans.tables import saved


def test_only_rows_that_may_match_are_marked(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), F.col("id").cast("string").alias("b"))
    listed = rows.where("a % 1000 = 7 or a is null").select(F.col("a").alias("x"), F.col("b").alias("y"))
    marked = rows_maybe_listed(rows, ["a", "b"], listed, "maybe")
    found = {r["b"] for r in marked.where("maybe").collect()}
    assert {r["y"] for r in listed.collect()} <= found and len(found) < 30
    assert marked.count() == 20_000 and marked.columns == ["a", "b", "maybe"]


def test_listed_rows_go_even_if_the_bitmap_is_full(spark, monkeypatch):
    rows = saved(spark.createDataFrame([(i % 300 or None, "text") for i in range(900)], "k long, text string"), "rows")
    for bits in (membership.BITS, 64):
        monkeypatch.setattr(membership, "BITS", bits)
        for listed in (rows.where("k % 3 = 0").select("k").distinct(), rows.select("k").limit(0)):
            listed = saved(listed, "listed")
            got = sorted(r["k"] or 0 for r in rows_not_listed(rows, "k", listed).collect())
            assert got == sorted(r["k"] or 0 for r in rows.join(listed, "k", "left_anti").collect())
