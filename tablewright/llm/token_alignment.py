"""Which tokens of two tokenizers stand for the same pieces of a text.

All tokens of both tokenizers are sorted by where they start, with the farthest
end so far carried along. A token that starts at that end begins a new group, so
groups are the shortest stretches at whose edges tokens of both end. Within a
group every token of one is linked with every token of the other.

How many documents link a pair of ids is counted over the whole corpus. Each
block of documents sends its distinct pairs and gets their totals back, so texts
are read once and no task needs all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.llm.byte_pairs import WORD_PATTERN
from tablewright.llm.blocks import BLOCKS_PER_FILE, number_values, numbered_blocks, one_list, ragged_take
from tablewright.plans.tables import load, saved

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Bytes of text that are aligned together.
BLOCK_TEXT = 4 << 20
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_ranks(file: str) -> dict[bytes, int]:
    """Bytes and ids of the tokens in a byte-level tokenizer's JSON file, which spells bytes as visible characters.

    Ids must follow the order of merges, as then they serve as ranks.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    content = json.loads(file)
    ids, merges = content["model"]["vocab"], content["model"]["merges"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    special = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): number for token, number in ids.items() if token not in special}


def sentence_pieces(model) -> list[bytes]:
    """The bytes of each id of a SentencePiece model."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    single = [re.fullmatch("<0x([0-9A-F]{2})>", n) for n in names]
    return [bytes.fromhex(s[1]) if s else n.replace("▁", " ").encode() for n, s in zip(names, single)]


def token_groups(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and each B token, given how many bytes they have; both cover the same bytes."""
    ends = np.concatenate((np.cumsum(sizes_a), np.cumsum(sizes_b)))
    starts = ends - np.concatenate((sizes_a, sizes_b))
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(ends), dtype=np.int64)
    groups[order] = np.cumsum(starts[order] >= np.concatenate(([0], reach[:-1]))) - 1
    return groups[: len(sizes_a)], groups[len(sizes_a) :]


def _times(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group and how often it has them."""
    both, times = np.unique(groups << 32 | ids, return_counts=True)
    return both >> 32, both & 0xFFFFFFFF, times


def group_links(group_a, ids_a, group_b, ids_b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair of ids (A's in the upper half) and how often the group links them."""
    group_a, ids_a, times_a = _times(group_a, ids_a)
    group_b, ids_b, times_b = _times(group_b, ids_b)
    held = np.bincount(group_b, minlength=int(group_a.max(initial=-1)) + 1)
    partners = ragged_take(held, group_a)
    left = np.repeat(np.arange(len(ids_a)), held[group_a])
    return group_a[left], ids_a[left] << 32 | ids_b[partners], times_a[left] * times_b[partners]


class _Aligner:
    """Aligns the distinct parts of a block. Built once in each task."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces_a, self.pieces_b = [b""] * (max(ranks.values()) + 1), sentence_pieces(self.b)
        for piece, number in ranks.items():
            self.pieces_a[number] = piece
        # No token reaches over a single space between words, unless B's vocabulary has such a piece.
        inside = any(re.search(rb"[^ ] ", p) for p in self.pieces_b)
        self.split = (lambda text: [text]) if inside else re.compile(r"(?<=\S)(?= \S)").split

    def align(self, parts: list[str]):
        """Per part whether both tokenizers give its bytes, its counts and its groups as text; then links."""
        a = [self.a.encode_ordinary(p) for p in parts]
        b = self.b.encode([p[1:] for p in parts], num_threads=1)
        right = []
        for i, part in enumerate(parts):
            joined = [b"".join(map(pieces.__getitem__, ids)) for pieces, ids in ((self.pieces_a, a[i]), (self.pieces_b, b[i]))]
            right.append(joined == [part.encode()] * 2)
            if not right[-1]:
                a[i] = b[i] = []
        n_a, n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (a, b))
        ids_a, ids_b = (np.array([i for ids in side for i in ids], dtype=np.int64) for side in (a, b))
        size_a, size_b = (np.array([len(p) for p in pieces], dtype=np.int64) for pieces in (self.pieces_a, self.pieces_b))
        group_a, group_b = token_groups(size_a[ids_a], size_b[ids_b])

        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        group, ids = np.concatenate((group_a, group_b)), np.concatenate((ids_a, ids_b))
        part = np.concatenate([np.repeat(np.arange(len(parts)), n) for n in (n_a, n_b)])
        order = np.lexsort((side, group))
        new_group = np.diff(group[order], prepend=-1) > 0
        mark = np.where(new_group, 0, np.where(np.diff(side[order], prepend=0) > 0, 1, 2))
        shown = [";|,"[m] + str(i) for m, i in zip(mark.tolist(), ids[order].tolist())]
        ends = np.cumsum(n_a + n_b).tolist()
        texts = ["".join(shown[first:last]) for first, last in zip([0, *ends], ends)]

        part_of_group = part[order][new_group]
        link_group, pairs, times = group_links(group_a, ids_a, group_b, ids_b)
        link_part = part_of_group[link_group]
        n_groups = np.bincount(part_of_group, minlength=len(parts))
        n_links = np.bincount(link_part, times, minlength=len(parts)).astype(np.int64)
        return np.array(right, dtype=bool), np.column_stack((n_a, n_b, n_groups, n_links)), texts, link_part, pairs, times


def _align_blocks(ranks: dict[bytes, int], model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(ranks, model)
        for number, rows in numbered_blocks(batches, BLOCK_TEXT):
            known: dict[str, int] = {}
            texts = rows.column(1).to_pylist()
            chosen = [np.array(number_values(aligner.split(" " + t), known) if t else [], np.int64) for t in texts]
            right, part_counts, shown, link_part, pairs, times = aligner.align(list(known))
            pairs, place = np.unique(pairs, return_inverse=True)
            sizes = np.bincount(link_part, minlength=len(known))
            counts = np.zeros((len(texts), len(_COUNTS)), dtype=np.int64)
            digests, linked, often = [""] * len(texts), [], []
            holders = np.zeros(len(pairs), dtype=np.int64)
            for i, parts in enumerate(chosen):
                if not len(parts) or not right[parts].all():
                    parts = parts[:0]
                else:
                    counts[i] = part_counts[parts].sum(axis=0)
                    groups = "".join(map(shown.__getitem__, parts.tolist()))[1:]
                    digests[i] = hashlib.sha256(groups.encode()).hexdigest()
                at = ragged_take(sizes, parts)
                distinct, inverse = np.unique(place[at], return_inverse=True)
                holders[distinct] += 1
                linked.append(distinct.astype(np.int32))
                often.append(np.bincount(inverse, times[at], len(distinct)).astype(np.int64))
            lists = {
                "ids": rows.column(0),
                **dict(zip(_COUNTS, counts.T.copy())),
                "groups_sha256": digests,
                "linked": np.array([len(x) for x in linked], dtype=np.int32),
                "numbers": np.concatenate(linked),
                "times": np.concatenate(often),
                "pairs": pairs,
                "holders": holders,
            }
            yield pa.RecordBatch.from_arrays([pa.array([number]), *map(one_list, lists.values())], ["block", *lists])

    return run


def _add_totals(texts: pa.Table, totals: pa.Table) -> pa.Table:
    column = {c: texts.column(c).combine_chunks().flatten() for c in texts.column_names if c != "block"}
    totals = totals.sort_by("number")
    numbers, times = column["numbers"].to_numpy(), column["times"].to_numpy()
    text = np.repeat(np.arange(len(column["ids"])), column["linked"].to_numpy())
    sums = {}
    for name, of_pair in (("n_best", totals["is_best"]), ("count_sum", totals["documents"])):
        found = np.zeros(len(column["ids"]), dtype=np.int64)
        np.add.at(found, text, times * of_pair.to_numpy().astype(np.int64)[numbers])
        sums[name] = found
    kept = {c: column[c] for c in (*_COUNTS, "groups_sha256")}
    return pa.table({"id": column["ids"], **kept, **sums})


def align_tokenizers(
    docs: DataFrame, byte_level: str, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B).

    `byte_level` is the text of A's JSON file, `model` the bytes of B's file. Both
    encode a space and the text. Returns for each row of `docs` the id column,
    `n_a` and `n_b` (tokens), `n_groups`, `n_links`, `groups_sha256` (a digest of
    the groups written like `a1,a2|b1;a3|b2`), `n_best` (links that no other
    partner of their A id exceeds in documents) and `count_sum` (documents that
    hold a link's pair, summed over links).

    Missing and empty texts, and those whose bytes a tokenizer changes, have no
    tokens: their counts are 0 and the digest is empty. Repeated rows count as
    documents of their own; other columns play no part.
    """
    kind = docs.select(col(id_col)).schema[0].dataType.simpleString()
    rows = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    lists = ", ".join(f"{c} array<long>" for c in _COUNTS)
    blocks = saved(
        rows.mapInArrow(
            _align_blocks(byte_level_ranks(byte_level), model),
            f"block long, ids array<{kind}>, {lists}, groups_sha256 array<string>, linked array<int>, "
            "numbers array<int>, times array<long>, pairs array<long>, holders array<long>",
        ),
        "aligned-tokens",
        "zstd",
        BLOCKS_PER_FILE,
    )
    each = F.posexplode(F.arrays_zip("pairs", "holders")).alias("number", "p")
    held = blocks.select(F.col("block").alias("holder"), each).select("holder", "number", "p.pairs", "p.holders")
    documents = held.groupBy("pairs").agg(F.sum("holders").alias("documents"))
    documents = saved(documents.withColumn("a", F.shiftright("pairs", 32)), "pair-documents")
    most = documents.groupBy("a").agg(F.max("documents").alias("most"))
    totals = documents.join(most, "a").select("pairs", "documents", (F.col("documents") == F.col("most")).cast("int").alias("is_best"))
    totals = held.join(totals, "pairs").select("holder", "number", "documents", "is_best")
    texts = blocks.drop("pairs", "holders").groupBy("block")
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return (
        texts.cogroup(totals.groupBy("holder"))
        .applyInArrow(_add_totals, f"id {kind}, {counts}, groups_sha256 string, n_best long, count_sum long")
        .withColumnRenamed("id", id_col)
    )


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of all `documents` under two public tokenizers, aligned."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        model = file.read()
    return align_tokenizers(load(spark, tables_dir, "documents"), byte_level, model)
