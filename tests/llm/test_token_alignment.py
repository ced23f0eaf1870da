"""Token alignment against a walk along both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import token_alignment
from tablewright.llm.blocks import BLOCKS_PER_FILE
from tablewright.llm.token_alignment import (
    BYTE_LEVEL_FILE, PIECE_FILE, align_tokenizers, byte_level_ranks, sentence_pieces, token_groups,
)

#: Made up for the test.
TEXTS = [
    None, "", " ", "x", "  two  spaces \n", "Tokenisation überrascht, n'est-ce pas? 漢字 😀", "<|endoftext|> <s> <unk>", "a" * 3000,
    "plain words repeat", "plain words repeat", "é x", "▁ is a piece mark",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def walk(a, b, pieces_a, pieces_b):
    groups, left, right, end_a, end_b = [], [], [], 0, 0
    a, b = list(a), list(b)
    while a or b:
        if end_a <= end_b:
            left.append(a.pop(0))
            end_a += len(pieces_a[left[-1]])
        else:
            right.append(b.pop(0))
            end_b += len(pieces_b[right[-1]])
        if end_a == end_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_a_walk_along_the_tokens(spark, files):
    a = tokenizers.Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    pieces_a, pieces_b = {i: piece for piece, i in byte_level_ranks(files[0]).items()}, sentence_pieces(b)
    aligned, holders = [], Counter()
    for text in TEXTS:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        whole = f" {text}".encode()
        if any(b"".join(p[i] for i in ids) != whole for p, ids in ((pieces_a, ids_a), (pieces_b, ids_b))):
            ids_a = ids_b = []
        aligned.append(walk(ids_a, ids_b, pieces_a, pieces_b))
        holders.update({(x, y) for left, right in aligned[-1] for x in left for y in right})
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)

    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(TEXTS)], "doc_id long, pairs string, text string")
    rows = {r["doc_id"]: r for r in align_tokenizers(docs.repartition(3), *files).collect()}
    assert len(rows) == len(TEXTS)
    for number, groups in enumerate(aligned):
        links = [(x, y) for left, right in groups for x in left for y in right]
        shown = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        assert tuple(rows[number])[1:] == (
            sum(len(left) for left, _ in groups),
            sum(len(right) for _, right in groups),
            len(groups),
            len(links),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "",
            sum(holders[link] == most[link[0]] for link in links),
            sum(holders[link] for link in links),
        )


@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)))
def test_groups_end_where_both_sides_end(a, b):
    ends_a, ends_b = (sorted({*ends, 40}) for ends in (a, b))
    groups = token_groups(np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0))
    common = sorted({*ends_a} & {*ends_b})
    for ends, found in zip((ends_a, ends_b), groups):
        assert found.tolist() == [sum(c < end for c in common) for end in ends]


def test_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_a_file_holds_few_blocks(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_TEXT", 10)
    docs = spark.createDataFrame([(i, "ten letters") for i in range(9)], "doc_id long, text string").coalesce(1)
    aligned = align_tokenizers(docs, *files)
    blocks = [pq.read_metadata(f.removeprefix("file://")).num_rows for f in aligned.inputFiles() if "aligned-tokens" in f]
    assert sum(blocks) == 9 and max(blocks) <= BLOCKS_PER_FILE
