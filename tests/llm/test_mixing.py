"""Sources meet their targets whatever the lengths of their documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.llm.mixing import mix_documents


def test_one_very_long_document_keeps_no_source_off_its_target(spark, scratch):
    size = F.when(F.col("id") % 30_000 == 0, 3_000_000).otherwise(200 + F.pmod(F.xxhash64("id"), F.lit(200))).cast("long")
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    source = F.when(F.col("id") >= 30_000, "b")
    rows = spark.range(60_000).select("id", source.alias("source"), size.alias("size"), draw.alias("draw"), F.col("id").alias("row"))
    rows.write.parquet(f"{scratch}/sized")
    sized = spark.read.parquet(f"{scratch}/sized")
    share = F.when(F.col("source") == "b", 0.5).otherwise(0.7)
    targets = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("target", F.col("source_size") * share)
    mixed = mix_documents(sized, targets)
    assert mixed.where("copies < 0 or copies > 3").isEmpty() and mixed.count() == 60_000
    sums = mixed.groupBy("source").agg((F.sum(F.col("copies") * F.col("size")) / F.first("target")).alias("met")).collect()
    assert [r.met for r in sums] == pytest.approx([1, 1], abs=5e-4)
