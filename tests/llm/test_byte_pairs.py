"""Byte-pair encoding against the tokenizer library that its rank files are made for."""

from __future__ import annotations

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from tablewright.llm.byte_pairs import RANK_FILE, WORD_PATTERN, decode_tokens, encode_texts, encoded_documents, read_ranks

#: Made up for the test: scripts, white space, broken words, special-token look-alikes and long runs.
TEXTS = [
    None, "", " ", "  \n\n x", "Don't  stop\tme now", "naïve Ωmega 漢字かな 😀👩‍👩‍👧", "<|endoftext|>", "\x00\x01\x1c a\x85b　c",
    "12345 67,89.0", "a" * 5000, "the quick brown fox " * 400, "the quick brown fox " * 400, "é ́ x",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(TEXTS)], "doc_id long, tokens string, text string")
    rows = decode_tokens(encode_texts(docs.repartition(3), ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["tokens"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_texts_are_encoded_where_they_are_read(spark, ranks, small_tables):
    encoded = encode_texts(spark.read.parquet(f"{small_tables}/documents.parquet"), ranks)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark, ranks):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def test_query_covers_all_documents(spark, small_tables):
    got = encoded_documents(spark, small_tables)
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    wrong = docs.join(got, "doc_id", "left").where(F.col("decoded_sha256").isNull() | (F.col("decoded_sha256") != digest))
    assert got.count() == docs.count() and wrong.count() == 0
