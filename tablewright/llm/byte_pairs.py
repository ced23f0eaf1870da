"""Byte-pair encoding of texts by given ranks, and decoding.

A text is first split into words by the tokenizer's pattern, and each word is
encoded by itself: starting from its bytes, the adjacent pair with the lowest
rank is merged until no pair has a rank. Words repeat, so a task merges each
distinct word of a block of texts once, and all of a block's words side by side:
every step merges the best pair of each word that still has one. Texts stay in
the task that reads them.

A step merges all occurrences of a word's best pair. Ranks made by merging in order
of rank, as those of published tokenizers, give the same tokens whether equal pairs
are merged together or one at a time.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.llm.blocks import ragged_take
from tablewright.llm.words import text_blocks
from tablewright.plans.tables import load

#: How texts are split into words before their bytes are merged.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: No word reaches over a space that stands before a visible character.
_PARTS = re.compile(r"(?= \S)")
#: Texts without these have a visible character after every space.
_OTHER_SPACES = re.compile(r" \s| \Z|\0")
_BLOCK_TEXT = 8 << 20
_NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token's bytes, from a file with lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks(NamedTuple):
    """The tokens of single bytes, and all pairs of tokens that can be merged.

    A pair is `left * size + right`; `pairs` is sorted and `merged` has each pair's token.
    """

    single: np.ndarray
    size: int
    pairs: np.ndarray
    merged: np.ndarray


def pair_ranks(ranks: dict[bytes, int]) -> PairRanks:
    size = max(ranks.values()) + 1
    merged: dict[int, int] = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                merged[left * size + right] = rank
    pairs = np.array(sorted(merged), dtype=np.int64)
    single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
    return PairRanks(single, size, pairs, np.array([merged[p] for p in pairs.tolist()], dtype=np.int32))


def _ranks_at(places: np.ndarray, tokens: np.ndarray, word: np.ndarray, known: PairRanks) -> np.ndarray:
    """The rank of the pair that begins at each place; a word's last token begins none."""
    found = np.full(len(places), _NO_RANK, dtype=np.int32)
    inside = np.flatnonzero(places + 1 < len(tokens))
    inside = inside[word[places[inside]] == word[places[inside] + 1]]
    if len(inside) and len(known.pairs):
        pairs = tokens[places[inside]].astype(np.int64) * known.size + tokens[places[inside] + 1]
        at = np.minimum(np.searchsorted(known.pairs, pairs), len(known.pairs) - 1)
        found[inside] = np.where(known.pairs[at] == pairs, known.merged[at], _NO_RANK)
    return found


def merge_pairs(words: list[bytes], known: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words, one word after another, and how many each word has."""
    tokens = known.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
    rank = _ranks_at(np.arange(len(tokens)), tokens, word, known)
    ended = [(word[:0], tokens[:0])]
    while len(tokens):
        begins = np.concatenate(([0], np.flatnonzero(word[1:] != word[:-1]) + 1))
        best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(word)))
        more = best != _NO_RANK
        ended.append((word[~more], tokens[~more]))
        tokens, word, rank, best = tokens[more], word[more], rank[more], best[more]
        merges = np.flatnonzero(rank == best)
        # Where equal pairs overlap, as in "aaa", every other one is merged, from the left.
        order = np.arange(len(merges))
        apart = np.diff(merges, prepend=-2) != 1
        merges = merges[(order - np.maximum.accumulate(np.where(apart, order, 0))) % 2 == 0]
        tokens[merges] = rank[merges]
        left = np.ones(len(tokens), dtype=bool)
        left[merges + 1] = False
        tokens, word, rank = tokens[left], word[left], rank[left]
        merges -= np.arange(len(merges))
        changed = np.concatenate((merges, merges[merges > 0] - 1))
        rank[changed] = _ranks_at(changed, tokens, word, known)
    word, tokens = (np.concatenate(column) for column in zip(*ended))
    return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def _parts(text: str) -> list[str]:
    """A text cut before each space that a visible character follows."""
    return _PARTS.split(text) if _OTHER_SPACES.search(text) else text.replace(" ", "\0 ").split("\0")


def _numbered(groups: Iterable[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct values, all groups' values as their numbers, and where each group's begin and end."""
    # Looking up a new value gives it the next number.
    known: dict[str, int] = defaultdict(count().__next__)
    numbers, ends = array("i"), [0]
    for group in groups:
        numbers.extend(map(known.__getitem__, group))
        ends.append(len(numbers))
    return list(known), np.array(numbers, dtype=np.int32), np.array(ends)


def _encode(texts: list[str | None], known: PairRanks) -> pa.ListArray:
    """The tokens of each text. Distinct parts are split into words once, distinct words merged once."""
    parts, of_texts, text_ends = _numbered(_parts(t) if t else [] for t in texts)
    words, of_parts, part_ends = _numbered(map(regex.compile(WORD_PATTERN).findall, parts))
    tokens, sizes = merge_pairs([w.encode() for w in words], known)
    for members, ends in ((of_parts, part_ends), (of_texts, text_ends)):
        tokens, sizes = tokens[ragged_take(sizes, members)], sizes[members]
        sizes = np.diff(np.concatenate(([0], np.cumsum(sizes)))[ends])
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text, as the id column and `tokens`.

    `ranks` must have a rank for every single byte. Texts are plain text: what looks
    like a special token is encoded like anything else. Missing and empty texts
    have no tokens. There is one row per row of `docs`, repeated ones and those
    without an id included; other columns play no part.
    """
    known = pair_ranks(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), _BLOCK_TEXT):
                rows = batch.slice(block.first, block.last - block.first)
                tokens = _encode(rows.column(1).to_pylist(), known)
                yield pa.RecordBatch.from_arrays([rows.column(0), tokens], ["id", "tokens"])

    rows = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens", name: str = "decoded") -> DataFrame:
    """Add the bytes that the tokens stand for, joined to one binary value; null for null."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token

    @F.pandas_udf("binary")
    def join_pieces(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda ids: None if ids is None else b"".join(map(pieces.__getitem__, ids.tolist())))

    return encoded.withColumn(name, join_pieces(col(tokens_col)))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of the tokens of all `documents`, and of the bytes they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = decode_tokens(encode_texts(load(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
