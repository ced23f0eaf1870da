"""Words and word shingles of many texts at once, as 64-bit hashes.

The functions work on the UTF-8 bytes that Arrow hands to a task, so that a
task handles megabytes of text with a few numpy calls. ASCII bytes never occur
inside a longer UTF-8 sequence, hence splitting bytes at ASCII characters is
the same as splitting the text at them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 18

#: Bytes of words made of letters, digits and non-ASCII characters.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes of words separated by white space alone.
NON_SPACE_BYTES = np.ones(256, dtype=bool)
NON_SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = False

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE, 2 * PIECE_BYTES), _powers(_INVERSE, 2 * PIECE_BYTES)


class TextBlock(NamedTuple):
    """Rows `first` to `last` (exclusive) of a batch; text i of the block is
    `data[bounds[i]:bounds[i + 1]]`. A missing text is empty."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column of texts into blocks of about `limit` bytes; a longer text is a block by itself."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    count = len(texts)
    if not count:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + count + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(count, max(last, first + 1))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def runs(block: TextBlock, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that `inside` marks; no run crosses two texts."""
    marked = inside[block.data]
    changes = np.flatnonzero(marked[1:] != marked[:-1]) + 1
    edges = block.bounds[(block.bounds > 0) & (block.bounds < len(marked))]
    joined = np.unique(edges[marked[edges - 1] & marked[edges]])
    outer = [0] * int(marked[:1].sum()) + [len(marked)] * int(marked[-1:].sum())
    if len(joined) or outer:
        changes = np.sort(np.concatenate((changes, joined, joined, outer)).astype(np.int64))
    return changes[::2], changes[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(block: TextBlock, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, A-Z taken as a-z, and where each text's words begin.

    The words of text i are `hashes[splits[i]:splits[i + 1]]`.
    """
    begins, ends = runs(block, inside)
    splits = np.searchsorted(begins, block.bounds)
    hashes = np.empty(len(begins), dtype=np.uint64)
    first = 0
    while first < len(begins):
        base = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, base + PIECE_BYTES, side="right")))
        span = ends[last - 1] - base
        up, down = (_UP, _DOWN) if span < len(_UP) else (_powers(_BASE, span + 1), _powers(_INVERSE, span + 1))
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block.data[base : base + span]] * up[:span], out=sums[1:])
        b, e = begins[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[e] - sums[b]) * down[b]
        first = last
    return mix(hashes), splits


def shingles(hashes: np.ndarray, splits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and where each text's runs begin.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(splits)
    total = len(hashes)
    joined = np.zeros(total, dtype=np.uint64)
    for place in range(size):
        joined[: max(0, total - place)] += hashes[place:] * _PLACES[place]
    whole = np.ones(total, dtype=bool)
    for back in range(1, size):
        whole[(splits[1:] - back)[counts >= back]] = False
    for words in range(1, size):
        at = splits[:-1][counts == words]
        joined[at] = np.uint64(words)
        for place in range(words):
            joined[at] += hashes[at + place] * _PLACES[place]
        whole[at] = True
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(joined[whole]), np.concatenate(([0], np.cumsum(per_text)))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Join batches sorted by `key` into tables of at least `rows` rows, the last
    may be shorter, so that no key's rows fall into two tables."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if count >= rows:
            last = held[-1].column(key)[-1]
            same = pc.index(pc.not_equal(batch.column(key), last), True).as_py()
            same = batch.num_rows if same < 0 else same
            if same:
                held.append(batch.slice(0, same))
            if same < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, count = [], 0
                batch = batch.slice(same)
            else:
                continue
        held.append(batch)
        count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
