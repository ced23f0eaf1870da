"""The stages of the corpus pipeline on small made-up documents and on whole tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.plans.tables import load, saved


def test_stages_keep_columns_and_do_their_work(spark, odd_tables):
    docs = load(spark, odd_tables, "documents")
    twice = saved(docs.unionByName(docs.limit(3)), "repeated-documents")
    names = twice.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, twice, odd_tables), "stage")
        assert kept.columns == names
        assert kept.select("doc_id").distinct().join(twice, "doc_id", "left_anti").count() == 0
        if name != "source mixing":
            assert 0 < kept.count() <= twice.count()
        twice = kept
    shards = corpus_pipeline.STAGES[-1][1](spark, twice, odd_tables)
    assert shards.count() == twice.count()


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_an_empty_table(spark, small_tables, stage):
    docs = saved(load(spark, small_tables, "documents").limit(0), "no-documents")
    assert corpus_pipeline.STAGES[stage][1](spark, docs, small_tables).count() == 0


def test_one_near_duplicate_stays(spark, small_tables):
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:-2] + ["other", "end"]), "something else entirely is here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, saved(docs, "near-copies"), small_tables)
    assert sum(r["doc_id"] < 3 for r in kept.collect()) == 1 and kept.count() == 4


def test_mixing_repeated_rows_meets_the_targets(spark, small_tables):
    rows = [(i % 40, "a few words of text " * (1 + i % 3), "abc"[i % 3]) for i in range(600)]
    docs = saved(spark.createDataFrame(rows, "doc_id long, text string, source string"), "mixed-documents")
    sizes = Counter()
    for r in corpus_pipeline.mix_sources(spark, docs, small_tables).collect():
        sizes[r["source"]] += len(r["text"].split())
    # Source a has a sixth of all words and may at most be taken three times.
    total = docs.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert {s: n / total for s, n in sizes.items()} == pytest.approx({"a": 1 / 2, "b": 1 / 3, "c": 1 / 6}, abs=0.02)


def test_mixing_leaves_texts_in_place(spark, small_tables):
    source = F.when(F.col("id") % 3 == 0, "a").otherwise("b")
    rows = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), source.alias("source"))
    docs = saved(rows, "many-documents")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        plan = corpus_pipeline.mix_sources(spark, docs, small_tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
