"""Language model scores against what all counts of the corpus give."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm.model_scores import quality_scores, score_by_models


def test_every_good_document_teaches_the_target_model(spark, scratch):
    ids = spark.range(120_000).withColumnRenamed("id", "doc_id")
    ids.withColumn("text", F.concat(F.lit("word"), F.col("doc_id") % 1000)).write.parquet(f"{scratch}/documents.parquet")
    ids.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    least, most = quality_scores(spark, scratch).agg(F.min("score"), F.max("score")).first()
    assert (least, most) == pytest.approx((0, 0), abs=1e-9)


def test_losses_come_from_exact_counts_of_a_large_vocabulary(spark):
    texts = [" ".join(f"w{(i * 100 + j) * 7919 % 150_000}" for j in range(100)) + " the end" * (i % 5) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = [t.split() for t in texts]
    models = []
    for corpus in (split[:900], split):
        models.append((Counter(w for t in corpus for w in t), Counter(p for t in corpus for p in zip(t, t[1:]))))
    size, vocabulary = models[0][0].total(), len(models[1][0])

    def loss(words, model):
        scale = size / model[0].total()
        chance = [(model[0][w] * scale + 0.5) / (size + 0.5 * vocabulary) for w in words]
        pairs = zip(words, words[1:], chance[1:])
        paired = [(model[1][a, b] * scale + 20 * c) / (model[0][a] * scale + 20) for a, b, c in pairs]
        return -sum(map(math.log, [chance[0], *paired])) / len(words)

    rows = score_by_models(docs, "doc_id < 900").collect()
    assert len(rows) == len(texts)
    for row in rows:
        wanted = [loss(split[row.doc_id], m) for m in models]
        assert (row.n_words, row.target_loss, row.background_loss) == pytest.approx((len(split[row.doc_id]), *wanted))


def test_targets_can_be_listed_by_id(spark):
    texts = ["", None, *[f"common word{i % 7} {'x y ' * (i % 3)}" for i in range(60)]]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (5, "repeated id")], "doc_id long, text string")
    listed = docs.where("doc_id % 3 = 2").select("doc_id").unionByName(docs.select("doc_id").where("doc_id is null"))
    by_list = sorted(map(str, score_by_models(docs, listed.unionByName(listed)).collect()))
    assert by_list == sorted(map(str, score_by_models(docs, "doc_id % 3 = 2").collect()))
    assert len(by_list) == len(texts) + 2
