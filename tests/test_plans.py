"""Physical plans keep the properties the operators rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tablewright import add_row_number, dedupe_audit, deduplicate, dropped_duplicates, filter_table, join_tables
from tablewright.operators.matching import within_one_edit
from tablewright.plans import joins


def executed(df) -> str:
    """The final adaptive plan of `df`, after running it (inputs here are small)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(plan: str) -> bool:
    return not any(k in plan for k in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"))


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    visits = spark.read.parquet(f"{small_tables}/visits.parquet")
    df = filter_table(visits, ["visit_id", "place", "spend"], basic="channel = 'phone'", order_by=["place", "visit_id"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,phone)]" in plan
    assert "ReadSchema: struct<visit_id:bigint,place:string,spend:string,channel:string>" in plan
    assert no_python(plan)


def test_dedupe_uses_aggregates_not_windows_over_the_key(spark, small_tables):
    visits = spark.read.parquet(f"{small_tables}/visits.parquet")
    for df in (
        deduplicate(visits, ["id"], ["received_at"]),
        dropped_duplicates(visits, ["visit_id"], ["received_at"]),
        dedupe_audit(visits, ["id", "place"]),
    ):
        plan = executed(df)
        assert "Window" not in plan
        assert "partial_" in plan
        assert no_python(plan)


def test_numbering_never_uses_one_partition(spark, small_tables, monkeypatch):
    visits = spark.read.parquet(f"{small_tables}/visits.parquet")
    plan = executed(add_row_number(visits.select("visit_id", "received_at"), ["received_at", "visit_id"]))
    assert "SinglePartition" not in plan
    assert no_python(plan)


def test_equi_join_is_not_a_nested_loop(spark, small_tables):
    plan = executed(joins.join_visits_contacts(spark, small_tables))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_skewed_key_is_split_by_adaptive_execution(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # A third of the left rows share one key, like a shared house account.
        left = spark.range(0, 30000).select(
            F.when(F.col("id") % 3 == 0, F.lit("1000")).otherwise(F.col("id").cast("string")).alias("id"),
            F.col("id").alias("n"),
        )
        right = spark.range(0, 30000).select(F.col("id").cast("string").alias("id"), F.lit("x").alias("name"))
        right = right.unionByName(spark.createDataFrame([("1000", "house")], "id string, name string"))
        out = join_tables(left, right, "table1.id = table2.id", ["n"], ["name"])
        plan = executed(out)
        assert "skew=true" in plan
        # Key '1000' is on 10,001 left rows (the multiples of 3 and row 1000)
        # and on 2 right rows; the other 19,999 left rows match once.
        assert out.count() == 10_001 * 2 + 19_999
        for how in ("right", "full"):
            both = join_tables(left, right.where("id <> '5'"), "table1.id = table2.id", ["n"], ["name"], how)
            plan = executed(both)
            assert "skew=true" in plan and "RightOuter" not in plan and "FullOuter" not in plan
            assert both.count() == 10_001 * 2 + 19_999 - (how == "right") + 10_000
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_preserved_side_joins_stay_hash_or_merge_joins(spark, small_tables, how):
    visits = spark.read.parquet(f"{small_tables}/visits.parquet")
    contacts = spark.read.parquet(f"{small_tables}/contacts.parquet")
    right_cols = ["full_name"] if how == "left" else []
    plan = executed(join_tables(visits, contacts, "table1.id = table2.id", ["visit_id"], right_cols, how=how))
    assert "NestedLoop" not in plan


def test_filter_on_text_pushes_to_scan(spark, small_tables):
    visits = spark.read.parquet(f"{small_tables}/visits.parquet")
    plan = executed(filter_table(visits, ["visit_id"], basic="place LIKE 'WEB%'"))
    assert "StringStartsWith(place,WEB)" in plan


def test_sort_spreads_a_repeated_key_over_partitions(spark):
    # Half of the rows are one identical row. Small partitions are not merged
    # here, so the test sees how the sort itself places the rows.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 4000).select(
            F.when(F.col("id") % 2 == 0, F.lit("same")).otherwise(F.col("id").cast("string")).alias("k")
        )
        sizes = (
            filter_table(df, order_by=["k"])
            .select(F.spark_partition_id().alias("p"))
            .groupBy("p")
            .count()
            .collect()
        )
        unspread = (
            filter_table(df, order_by=["k"], spread_ties=False)
            .select(F.spark_partition_id().alias("p"))
            .groupBy("p")
            .count()
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert max(r["count"] for r in unspread) >= 2000
    assert max(r["count"] for r in sizes) < 2000
    ordered = [r["k"] for r in filter_table(df, order_by=["k"]).collect()]
    assert ordered == sorted(ordered)


def test_near_equal_texts_are_matched_without_moving_them(spark):
    words = spark.createDataFrame([("a",), ("ab",)], "w string")
    plan = within_one_edit(words, words)._jdf.queryExecution().optimizedPlan().toString()
    for side in ("left", "right"):
        assert re.search(rf"Project \[xxhash64\({side}#\d+, 42\) AS {side}_id#\d+L, {side}_key#\d+L\]", plan)
