"""Score documents by the difference of two language models' losses.

One model learns from target documents, the other from all documents. Both
count every word and word pair of their corpus, are brought to the same size,
and are smoothed alike, so that their losses per word can be compared. A
document that the target model finds easier than the background model, a
negative difference, resembles the target.

The vocabulary grows with the corpus, so no task holds all of it. Documents are
cut into blocks, each one row with its texts compressed, as they move more than
once. Each block sends its distinct words and pairs, as 64-bit hashes,
to the ranges of hashes they fall into; each range adds up its counts over all
blocks and returns to every block the counts of what that block sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.llm.blocks import BLOCKS_PER_FILE, numbered_blocks, one_list, pack, unpack
from tablewright.llm.words import NON_SPACE_BYTES, TextBlock, mix, text_blocks, whole_groups, word_hashes
from tablewright.plans.tables import load, saved

#: Bytes of text in a block; a longer text is a block by itself.
BLOCK_TEXT = 4 << 20
#: Bytes of text for each range of hashes; a range's counts from all blocks are added up at once.
RANGE_TEXT = 4 << 20
#: Words of evidence for which the word model counts in the pair model.
BACKOFF = 20.0
SMOOTHING = 0.5


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all first bytes first, then all second bytes and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


def _distinct(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.concatenate((np.ones(len(ordered[:1]), dtype=bool), ordered[1:] != ordered[:-1])))


def _terms(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its hash, the hash of its pair with the word before, whether there is one, and its text.

    Hashes of words are even, those of pairs are odd.
    """
    hashes, splits = word_hashes(block, NON_SPACE_BYTES)
    pairs = np.zeros(len(hashes), dtype=np.uint64)
    pairs[1:] = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    led = np.ones(len(hashes), dtype=bool)
    led[splits[:-1][np.diff(splits) > 0]] = False
    text = np.repeat(np.arange(len(splits) - 1), np.diff(splits))
    return hashes & ~np.uint64(1), pairs | np.uint64(1), led, text


def _compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its ids, the ends of its texts, the texts, and the places of target documents."""
    for number, rows in numbered_blocks(batches, BLOCK_TEXT):
        (block,) = text_blocks(rows.column(1), 1 << 62)
        columns = [
            pa.array([number]),
            one_list(rows.column(0)),
            one_list(block.bounds[1:]),
            pa.array([pa.compress(block.data, "zstd", asbytes=True)], pa.binary()),
            one_list(np.flatnonzero(rows.column(2).to_numpy(zero_copy_only=False))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "ends", "texts", "targets"])


def _open_block(ends: pa.ListScalar, texts: pa.BinaryScalar) -> TextBlock:
    bounds = np.concatenate(([0], ends.values.to_numpy()))
    data = pa.decompress(texts.as_buffer(), int(bounds[-1]), "zstd")
    return TextBlock(0, len(bounds) - 1, np.frombuffer(data, dtype=np.uint8), bounds)


def _count(ranges: int):
    """Distinct words and pairs of each block with their counts, one row per range of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ends, texts, targets in zip(*batch.columns):
                words, pairs, led, text = _terms(_open_block(ends, texts))
                chosen = np.zeros(len(ends), dtype=bool)
                if targets.is_valid:
                    chosen[targets.values.to_numpy()] = True
                wanted = chosen[text]
                every = np.sort(np.concatenate((words, pairs[led])))
                starts = _distinct(every)
                terms, background = every[starts], np.diff(starts, append=len(every))
                every = np.sort(np.concatenate((words[wanted], pairs[led & wanted])))
                starts = _distinct(every)
                target = np.zeros(len(terms), dtype=np.int64)
                target[np.searchsorted(terms, every[starts])] = np.diff(starts, append=len(every))
                places = ((terms >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                cuts = _distinct(places)
                parts = list(zip(cuts, [*cuts[1:], len(terms)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(places[cuts].astype(np.int64)),
                        pa.array(np.full(len(cuts), number.as_py())),
                        pa.array([_pack(np.diff(terms[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                        pa.array([pack(target[a:b]) for a, b in parts], pa.binary()),
                        pa.array([pack(background[a:b]) for a, b in parts], pa.binary()),
                    ],
                    ["range", "block", "terms", "target", "background"],
                )

    return run


def _add_up_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "range", 1):
        ranges = table.column("range").to_numpy()
        edges = [*_distinct(ranges), len(ranges)]
        for first, last in zip(edges, edges[1:]):
            yield from _add_up(table.slice(first, last - first)).to_batches()


def _add_up(table: pa.Table) -> pa.Table:
    """Counts over all blocks of one range's words and pairs, for each block those that it sent, in order.

    The first row also has the range's number of distinct words and their counts.
    """
    table = table.sort_by("block")
    sent = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in table["terms"].to_pylist()]
    terms, place = np.unique(np.concatenate(sent), return_inverse=True)
    totals = []
    for name in ("target", "background"):
        counts = np.concatenate([unpack(x) for x in table[name].to_pylist()])
        totals.append(np.bincount(place, counts, len(terms)).astype(np.int64))
    ends = np.cumsum([0, *map(len, sent)])
    blocks = table["block"].to_numpy()
    starts = _distinct(blocks)
    asked = []
    for first, last in zip(starts, [*starts[1:], len(blocks)]):
        own = place[ends[first] : ends[last]]
        asked.append(own if last - first == 1 else np.unique(own))
    words = terms & np.uint64(1) == 0
    sums = [int(words.sum()), *(int(t[words].sum()) for t in totals)]
    return pa.table(
        {
            "block": blocks[starts],
            "range": pa.array(np.full(len(starts), table["range"][0].as_py())),
            **{n: pa.array([_pack(t[own]) for own in asked], pa.binary()) for n, t in zip(("target", "background"), totals)},
            **{n: pa.array([s] + [0] * (len(starts) - 1), pa.int64()) for n, s in zip(("words", "target_words", "all_words"), sums)},
        }
    )


def _losses(counts: np.ndarray, scale: float, size: float, vocabulary: int, words, pairs, led) -> np.ndarray:
    """Loss of each word, given the places of words and pairs in `counts`, which are brought to `size` words by `scale`."""
    seen = counts[words] * scale
    chance = (seen + SMOOTHING) / (size + SMOOTHING * vocabulary)
    paired = (counts[pairs] * scale + BACKOFF * chance) / (np.roll(seen, 1) + BACKOFF)
    return -np.log(np.where(led, paired, chance))


def _score(vocabulary: int, target_words: int, all_words: int):
    def run(texts: pa.Table, counted: pa.Table) -> pa.Table:
        counted = counted.sort_by("range")
        # The texts of a block are a single row.
        ids, ends = texts["ids"][0].values, texts["ends"][0]
        count = np.zeros(len(ids), dtype=np.int64)
        losses = np.zeros((2, len(ids)))
        words, pairs, led, text = _terms(_open_block(ends, texts["texts"][0]))
        if len(words):
            pairs[~led] = words[~led]
            _, place = np.unique(np.concatenate((words, pairs)), return_inverse=True)
            count = np.bincount(text, minlength=len(ids))
            for i, (name, size) in enumerate((("target", target_words), ("background", all_words))):
                counts = np.concatenate([_unpack(x, np.int64) for x in counted[name].to_pylist()])
                lost = _losses(counts, target_words / max(1, size), target_words, vocabulary, *np.split(place, 2), led)
                losses[i] = np.bincount(text, lost, len(ids))
        target, background = losses / np.maximum(count, 1)
        return pa.table(
            {"id": ids, "n_words": count, "target_loss": target, "background_loss": background, "score": target - background}
        )

    return run


def score_by_models(
    docs: DataFrame, is_target: str | Column | DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cross-entropy difference of every document.

    Rows where `is_target` is true teach the target model, all rows the
    background model; null counts as false. `is_target` may also be a table
    whose id column lists the target documents; its ids may repeat. Returns the
    id column, `n_words`, the losses per word `target_loss` and
    `background_loss` in nats, and `score`, their difference. Texts without
    words, also missing ones, have losses of 0.
    """
    listed = isinstance(is_target, DataFrame)
    chosen = F.lit(False) if listed else F.expr(is_target) if isinstance(is_target, str) else is_target
    kind = docs.select(col(id_col)).schema[0].dataType.simpleString()
    rows = docs.select(col(id_col).alias("id"), col(text_col).alias("text"), F.coalesce(chosen, F.lit(False)).alias("target"))
    blocks = rows.mapInArrow(
        _compress_blocks, f"block long, ids array<{kind}>, ends array<long>, texts binary, targets array<long>"
    )
    blocks = saved(blocks, "score-texts", rows_per_file=BLOCKS_PER_FILE)
    ranges = (blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0) // RANGE_TEXT + 1
    taught = blocks
    if listed:
        # Only ids meet the list; texts then get their targets block by block.
        places = blocks.select("block", F.posexplode("ids").alias("place", "id"))
        places = places.join(is_target.select(col(id_col).alias("id")), "id", "left_semi")
        places = places.groupBy("block").agg(F.collect_list(F.col("place").cast("long")).alias("targets"))
        taught = blocks.drop("targets").join(saved(places, "score-targets"), "block", "left")
    sent = taught.select("block", "ends", "texts", "targets").mapInArrow(
        _count(ranges), "range long, block long, terms binary, target binary, background binary"
    )
    counted = sent.repartition("range").sortWithinPartitions("range").mapInArrow(
        _add_up_ranges, "block long, range long, target binary, background binary, words long, target_words long, all_words long"
    )
    counted = saved(counted, "score-counts", "zstd")
    sums = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "target_words", "all_words")]).first()
    texts = blocks.select("block", "ids", "ends", "texts").groupBy("block")
    scored = texts.cogroup(counted.select("block", "range", "target", "background").groupBy("block")).applyInArrow(
        _score(*sums), f"id {kind}, n_words long, target_loss double, background_loss double, score double"
    )
    return scored.withColumnRenamed("id", id_col)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all `documents` against those labelled as good and not toxic."""
    good = load(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return score_by_models(load(spark, tables_dir, "documents"), good)
