"""A corpus prepared for training: toxic documents, near duplicates and benchmark
texts go, sources are mixed to their weights, and the rest is put into shards.

Each stage is a function of (spark, docs, tables_dir). `run` writes what a stage
returns as Parquet and reads it again as the next one's documents. All stages
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col, fresh_name
from tablewright.llm.decontamination import build_index, search_index
from tablewright.llm.mixing import balance_sources, mixing_columns, shared_targets, sized_documents, take_copies
from tablewright.llm.ngram_join import near_duplicate_groups
from tablewright.llm.sharding import assign_shards
from tablewright.llm.toxicity import score_toxicity
from tablewright.operators.membership import rows_not_listed
from tablewright.plans.tables import load, saved

TOXIC_FROM = 0.7


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key from id and text, since ids may repeat or be missing."""
    key = fresh_name(docs, "document_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number for each row. `docs` is a saved table, so that every scan gives the same numbers."""
    row = fresh_name(docs, "document_row")
    return docs.withColumn(row, F.monotonically_increasing_id()), row


def _without(keyed: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    return rows_not_listed(keyed, key, saved(rejected.select(key).distinct(), "rejected"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are toxic with a probability of 0.7 or more go."""
    keyed, key = _keyed(docs)
    labels = load(spark, tables_dir, "labels").select(F.col("doc_id").alias("labelled"), "toxic")
    known = keyed.select("doc_id", key).join(labels, F.col("doc_id") == F.col("labelled")).select(key, "toxic")
    scored = score_toxicity(keyed, known, id_col=key)
    return _without(keyed, key, scored.where(F.col("score") >= TOXIC_FROM)).select(*map(col, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles one stays."""
    numbered, row = _numbered(docs)
    groups = near_duplicate_groups(numbered, size=5, percent=80, id_col=row)
    return _without(numbered, row, groups.where(F.col(row) != F.col("component_id"))).select(*map(col, docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold ten words in a row of a benchmark text go."""
    keyed, key = _keyed(docs)
    found = search_index(build_index(keyed, key), load(spark, tables_dir, "benchmark"), id_col=key)
    return _without(keyed, key, found.where(F.size("items") > 0)).select(*map(col, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are left out or repeated until their sources have their weights."""
    sized = sized_documents(docs)
    rules, changes = balance_sources(sized, shared_targets(sized))
    whole = docs.select(F.struct("*").alias("document"), *mixing_columns())
    each = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return take_copies(whole, rules, changes).select("document", each).select("document.*")


def shard_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, in 24 shards of nearly equal bytes."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
