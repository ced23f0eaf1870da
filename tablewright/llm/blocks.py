"""Blocks of texts that share what is computed for their distinct parts.

Most parts of texts, such as words, occur again and again. A block numbers its
distinct parts, a task works on those alone, and each text is a list of numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tablewright.llm.words import text_blocks

#: Bytes of text in a block; a longer text is a block by itself.
BLOCK_TEXT = 16 << 20
#: Blocks in a file, and so the most that a task reads back at once.
BLOCKS_PER_FILE = 2


def numbered_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_TEXT) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches of ids and texts into blocks of about `limit` bytes, numbered without repeats over all tasks.

    A task that runs again over the same rows gives the same numbers.
    """
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for block in text_blocks(batch.column(1), limit):
            yield number, batch.slice(block.first, block.last - block.first)
            number += 1


def number_values(values: Iterable[str], known: dict[str, int]) -> list[int]:
    """The number of each value in `known`, which new values are added to."""
    return [known.setdefault(v, len(known)) for v in values]


def ragged_take(sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Where the values of the picked groups stand, if groups of `sizes` values lie one after another."""
    taken = sizes[picks]
    total = int(taken.sum())
    kind = np.int32 if max(total, int(sizes.sum())) < 1 << 31 else np.int64
    starts = (np.cumsum(sizes) - sizes)[picks] - (np.cumsum(taken) - taken)
    places = np.repeat(starts.astype(kind), taken)
    places += np.arange(total, dtype=kind)
    return places


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all first bytes first, then all second bytes and so on, which compresses well."""
    return np.ascontiguousarray(numbers, dtype=np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def one_list(values) -> pa.ListArray:
    """All values as the list of a single row."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
