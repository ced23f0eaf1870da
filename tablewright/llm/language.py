"""Language of documents by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.llm.words import TextBlock, text_blocks
from tablewright.plans.tables import load

UNKNOWN = "und"
CELLS = 1 << 16
LONGEST = 3
#: At most about this many labelled documents of each language are learnt from.
LEARNT_DOCUMENTS = 5_000
BLOCK_BYTES = 1 << 18
SMOOTHING = 0.5


@cache
def _letters() -> np.ndarray:
    """For each character the small letter that stands for it; 0 where it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngram_cells(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells of all n-grams of letters within words, and the text that each belongs to.

    A word's edges count as a character.
    """
    codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(characters[block.bounds]))
    letters = _letters()[codes]
    # Of a stretch without letters one place is enough.
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    keep[1:] |= text[1:] != text[:-1]
    letters, text = letters[keep], text[keep]
    joined = np.zeros(len(letters), dtype=np.uint32)
    for size in range(1, LONGEST + 1):
        joined = joined[: len(letters) - size + 1] * np.uint32(0x9E3779B1) + letters[size - 1 :] + np.uint32(size)
        whole = text[size - 1 :] == text[: len(joined)]
        if size == 1:
            whole = letters > 0
        mixed = (joined ^ (joined >> np.uint32(15))) * np.uint32(0x85EBCA77)
        yield (mixed >> np.uint32(16))[whole], text[: len(joined)][whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), dtype=object)
        for block in text_blocks(batch.column(1), BLOCK_BYTES):
            own = languages[block.first : block.last]
            names, numbers = np.unique(own.astype(str), return_inverse=True)
            for cells, text in ngram_cells(block):
                found = np.bincount(numbers[text] * CELLS + cells, minlength=len(names) * CELLS).reshape(-1, CELLS)
                for name, row in zip(names.tolist(), found, strict=True):
                    counts[name] = counts.get(name, 0) + row
    for name, row in counts.items():
        cells = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(cells)), pa.array(cells), pa.array(row[cells].astype(np.int64))], ["lang", "cell", "n"]
        )


def _score(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, priors, table = sent.value
        for batch in batches:
            best = np.full(batch.num_rows, UNKNOWN, dtype=object)
            score = np.zeros(batch.num_rows)
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                count = block.last - block.first
                sums = np.tile(priors, (count, 1))
                seen = np.zeros(count, dtype=np.int64)
                for cells, text in ngram_cells(block):
                    seen += np.bincount(text, minlength=count)
                    for i in range(len(names)):
                        sums[:, i] += np.bincount(text, table[i][cells], minlength=count)
                if not len(names):
                    continue
                top = sums.argmax(axis=1)
                chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                known = np.flatnonzero(seen)
                best[block.first + known] = names[top[known]]
                score[block.first + known] = chance[known]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(score)], ["id", "lang_pred", "score"]
            )

    return run


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict the language of every document from its whole text.

    `labelled` has documents with a known language to learn from; of each
    language about LEARNT_DOCUMENTS are used, picked by a hash of the id. Rows
    without a language teach nothing. Returns the id column, `lang_pred` and
    `score`, the probability of that language. A text that is missing or has
    no letter is `und` with score 0, as is every text if nothing was learnt.
    """
    spark = docs.sparkSession
    labelled = labelled.where(col(lang_col).isNotNull() & col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(col(lang_col)).count().collect()}
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(col(lang_col) == name, min(1.0, LEARNT_DOCUMENTS / size)).otherwise(share)
    picked = labelled.where(F.pmod(F.xxhash64(col(id_col)), F.lit(1_000_000)) < share * 1_000_000)
    counted = picked.select(col(lang_col), col(text_col)).mapInArrow(_count, "lang string, cell long, n long")
    counted = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = np.array(sorted(sizes), dtype=object)
    table = np.full((len(names), CELLS), SMOOTHING)
    np.add.at(table, (np.searchsorted(names, counted["lang"].to_numpy(object)), counted["cell"].to_numpy(int)), counted["n"])
    table = np.log(table / table.sum(axis=1, keepdims=True)) if len(names) else table
    priors = np.log(np.array([sizes[n] for n in names], dtype=float) / max(1, sum(sizes.values())))
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    scored = docs.select(col(id_col), col(text_col)).mapInArrow(
        _score(spark.sparkContext.broadcast((names, priors, table))), f"id {kind}, lang_pred string, score double"
    )
    return scored.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all `documents`, learnt from four fifths of them."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
