"""Benchmark decontamination with a positional inverted index of the corpus.

The index holds, for every block of documents, the positions of each of its
terms. It is written once and can be searched for any number of test texts. A
search takes windows of consecutive test words, starts from the positions of
the window's rarest term, and intersects them with the positions of the other
terms, rarest first, each shifted by its place in the window. What is left are
exact occurrences of the phrase. Allowing each term some distance from its place
gives proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tablewright.functions.names import col
from tablewright.llm.words import WORD_BYTES, text_blocks, word_hashes
from tablewright.plans.tables import load, saved

#: Words of documents whose positions are held in one row of the index.
BLOCK_WORDS = 1 << 21
#: Windows of test texts that are sent to the tasks at once.
SEARCHED_WINDOWS = 1 << 17


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
    words = number = 0

    def row() -> pa.RecordBatch:
        hashes = np.concatenate([h for _, _, h in held])
        counts = np.concatenate([c for _, c, _ in held])
        ids = pa.concat_arrays([i for i, _, _ in held])
        order = np.argsort(hashes, kind="stable").astype(np.int32)
        terms, starts = np.unique(hashes[order], return_index=True)
        whole = pa.array([0, len(ids)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([TaskContext.get().partitionId() << 32 | number]),
                pa.ListArray.from_arrays(whole, ids),
                pa.ListArray.from_arrays(whole, pa.array(counts)),
                pa.array([terms.tobytes()], pa.binary()),
                pa.array([starts.astype(np.int32).tobytes()], pa.binary()),
                pa.array([order.tobytes()], pa.binary()),
            ],
            ["block", "ids", "words", "terms", "starts", "positions"],
        )

    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hashes, splits = word_hashes(block, WORD_BYTES)
            held.append((batch.column(0).slice(block.first, block.last - block.first), np.diff(splits), hashes))
            words += len(hashes)
            if words >= BLOCK_WORDS:
                yield row()
                held, words, number = [], 0, number + 1
    if held:
        yield row()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of all texts to the session's shared folder.

    Words are runs of letters, digits and non-ASCII characters, A-Z taken as
    a-z. A row of the index holds the ids of its documents with their numbers
    of words, the distinct terms (hashes), and per term its positions.
    """
    kind = docs.select(id_col).schema[0].dataType
    fields = [("block", LongType()), ("ids", ArrayType(kind)), ("words", ArrayType(LongType()))]
    fields += [(name, BinaryType()) for name in ("terms", "starts", "positions")]
    schema = StructType([StructField(*f) for f in fields])
    return saved(docs.select(col(id_col), col(text_col)).mapInArrow(_index, schema), "word-index", "zstd")


class Windows(NamedTuple):
    """Distinct windows of test words: `terms` padded with 0 beyond `length`, and
    the items that each holds for, `items[splits[i]:splits[i + 1]]`."""

    terms: np.ndarray
    length: np.ndarray
    items: np.ndarray
    splits: np.ndarray


def windows_of(items: DataFrame, size: int, id_col: str, text_col: str) -> Iterator[Windows]:
    """The windows of all test texts, in portions of bounded size."""
    terms: list[np.ndarray] = []
    lengths: list[int] = []
    names: list[str] = []
    for row in items.select(col(id_col).cast("string"), col(text_col)).toLocalIterator():
        for block in text_blocks(pa.array([row[1]], pa.string())):
            words, _ = word_hashes(block, WORD_BYTES)
            for first in range(0, max(1, len(words) - size + 1) if len(words) else 0):
                own = words[first : first + size]
                terms.append(np.pad(own, (0, size - len(own))))
                lengths.append(len(own))
                names.append(row[0])
                if len(names) == SEARCHED_WINDOWS:
                    yield _distinct(terms, lengths, names)
                    terms, lengths, names = [], [], []
    yield _distinct(terms, lengths, names)


def _distinct(terms: list, lengths: list, names: list) -> Windows:
    if not names:
        return Windows(np.zeros((0, 1), np.uint64), np.zeros(0, np.int64), np.zeros(0, object), np.zeros(1, np.int64))
    rows, at = np.unique(np.column_stack((np.array(terms), np.array(lengths, np.uint64))), axis=0, return_inverse=True)
    at = at.ravel()
    order = np.argsort(at, kind="stable")
    splits = np.searchsorted(at[order], np.arange(len(rows) + 1))
    return Windows(rows[:, :-1].copy(), rows[:, -1].astype(np.int64), np.array(names, dtype=object)[order], splits)


def _occurrences(
    windows: Windows, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in one block of the index: the window, and the position of its first word."""
    size = windows.terms.shape[1]
    used = np.arange(size) < windows.length[:, None]
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    window = np.flatnonzero(((terms[at] == windows.terms) | ~used).all(axis=1))
    counts = np.diff(np.append(starts, len(positions)))
    frequency = np.where(used[window], counts[at[window]], np.iinfo(np.int64).max)
    rarest = np.argsort(frequency, axis=1, kind="stable")
    # All lists one after another; a term's number before each position keeps them in order.
    lists = np.repeat(np.arange(len(terms), dtype=np.int64), counts) << 32 | positions
    place = rarest[:, 0]
    anchor = at[window, place]
    many = counts[anchor]
    which = np.repeat(np.arange(len(window)), many)
    reach = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    first = positions[starts[anchor][which] + reach].astype(np.int64) - place[which]
    for rank in range(1, size):
        place = rarest[which, rank]
        there = np.flatnonzero(place < windows.length[window[which]])
        least = (at[window[which[there]], place[there]].astype(np.int64) << 32) + np.maximum(
            first[there] + place[there] - slack, 0
        )
        found = np.minimum(np.searchsorted(lists, least), len(lists) - 1)
        gone = there[(lists[found] < least) | (lists[found] > least + 2 * slack)]
        keep = np.ones(len(which), dtype=bool)
        keep[gone] = False
        which, first = which[keep], first[keep]
    return window[which], first


def _search(sent, near: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = sent.value
        for batch in batches:
            for i in range(batch.num_rows):
                counts = batch.column(2)[i].values.to_numpy()
                terms, starts, positions = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in ((3, np.uint64), (4, np.int32), (5, np.int32))
                )
                ends = np.cumsum(counts)
                spans: list[list] = [[] for _ in counts]
                found: tuple[list[set], list[set]] = ([set() for _ in counts], [set() for _ in counts])
                for kind, slack in enumerate((0, near) if len(terms) and len(windows.length) else ()):
                    window, first = _occurrences(windows, terms, starts, positions, slack)
                    last = first + windows.length[window]
                    doc = np.searchsorted(ends, np.maximum(first, 0), side="right")
                    inside = (first >= 0) & (last <= ends[np.minimum(doc, len(ends) - 1)])
                    window, first, last, doc = window[inside], first[inside], last[inside], doc[inside]
                    begin = (ends - counts)[doc]
                    for w, d in np.unique(np.column_stack((window, doc)), axis=0).tolist():
                        found[kind][d].update(windows.items[windows.splits[w] : windows.splits[w + 1]])
                    if not kind:
                        order = np.lexsort((first, doc))
                        for d, a, b in np.column_stack((doc, first - begin, last - begin))[order].tolist():
                            if spans[d] and a <= spans[d][-1]["end"]:
                                spans[d][-1]["end"] = max(b, spans[d][-1]["end"])
                            else:
                                spans[d].append({"start": a, "end": b})
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column(0)[i].as_py()] * len(counts), pa.int64()),
                        pa.array(np.arange(len(counts))),
                        batch.column(1)[i].values,
                        pa.array(counts),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        *(pa.array([sorted(s) for s in x], pa.list_(pa.string())) for x in found),
                    ],
                    ["block", "place", "id", "n_words", "spans", "items", "near_items"],
                )

    return run


def search_index(
    index: DataFrame,
    items: DataFrame,
    size: int = 10,
    near: int = 2,
    item_id: str = "item_id",
    item_text: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Find the test texts of `items` in the indexed documents.

    A test text occurs in a document if any `size` consecutive words of it do;
    of a shorter text, all its words. Returns one row per document: the id
    column, `n_words`, `spans` (the document's words inside occurrences, as
    non-overlapping `(start, end)`), `items` (ids, as text, of the test texts
    that occur) and `near_items` (those of which a window occurs with every
    word at most `near` words away from its place). Missing and empty texts
    occur nowhere; a missing item id counts as the text `null`.
    """
    spark = index.sparkSession
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"""block long, place long, id {kind}, n_words long, spans array<struct<start:long,end:long>>,
        items array<string>, near_items array<string>"""
    items = items.withColumn(item_id, F.coalesce(col(item_id).cast("string"), F.lit("null")))
    parts = [
        index.mapInArrow(_search(spark.sparkContext.broadcast(windows), near), schema)
        for windows in windows_of(items, size, item_id, item_text)
    ]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("block", "place").agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")],
        )
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        _joined(F.array_sort("spans")).alias("spans"),
        *[F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items")],
    )


def _joined(spans):
    """Unite spans, sorted by start, that overlap or touch."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        return F.when(
            last.isNotNull() & (span.start <= last.end),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate("spans", empty, lambda done, span: add(done, span))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which `documents` hold ten words in a row of a `benchmark` text."""
    found = search_index(build_index(load(spark, tables_dir, "documents")), load(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
