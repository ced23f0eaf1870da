"""Secrets in texts, judged by how many repositories and owners hold them.

Credentials with a telling form are found by patterns. Other random-looking
strings are only candidates: one that many owners hold is an example copied
around (a sample key, a checksum of a common file), one that few owners hold
looks like a live credential. So the hashes of all candidates are counted over
the whole corpus by distinct repositories and owners, and candidates held by
few become findings of the kind `owned`. Pattern findings always stay; they are
counted alike and told apart as widely copied or owner-specific.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.llm.words import runs, text_blocks
from tablewright.plans.tables import load, saved

#: In the order in which findings at one start are listed.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ASSIGN_LENGTH, ACCESS_LENGTH, CANDIDATE_LENGTH = 6, 20, 20

_CANDIDATE_BYTES = np.zeros(256, dtype=bool)
_CANDIDATE_BYTES[[ord(c) for c in "+/_=-"] + [*range(48, 58), *range(65, 91), *range(97, 123)]] = True

_FOUND = "array<struct<kind:int,start:int,end:int,value:long>>"


def _looks_random(text: str) -> bool:
    """Letters and digits change places often, as in keys but not in words, dates or numbers."""
    digits = sum(map(str.isdigit, text))
    changes = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", text))
    return digits >= 3 and len(text) - digits >= 3 and changes >= 4 and len(set(text)) >= 10


def _value(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Pattern findings and candidates of one text as (kind, start, end, hash of the secret), in order.

    Positions are code points, `end` is exclusive. A candidate that overlaps a
    pattern finding is part of it and not listed again.
    """
    found = []
    if "=" in text or ":" in text:
        found += [(0, m.start(), m.end(), _value(m[1])) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), _value(m[0])) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(2, m.start(), m.end(), _value(m[0])) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= m.end()) and _looks_random(m[0]):
            found.append((3, m.start(), m.end(), _value(m[0])))
    return sorted(found, key=lambda x: (x[1], x[0]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(
        pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])
    )
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        found: list[list] = [[] for _ in range(batch.num_rows)]
        for block in text_blocks(texts):
            starts, ends = runs(block, _CANDIDATE_BYTES)
            long = starts[ends - starts >= CANDIDATE_LENGTH]
            rows = set(np.searchsorted(block.bounds, long, side="right").tolist())
            for row in range(block.first, block.last):
                begin, end = block.bounds[row - block.first : row - block.first + 2]
                if row - block.first + 1 in rows or _may_assign(block.data[begin:end]):
                    found[row] = [
                        dict(zip(("kind", "start", "end", "value"), x, strict=True)) for x in find_spans(texts[row].as_py())
                    ]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(found, kind)], [*batch.schema.names[:-1], "found"]
        )


def _may_assign(data: np.ndarray) -> bool:
    raw = data.tobytes()
    return b"=" in raw or b":" in raw


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository: str | Column = "source",
    owner: str | Column = "source",
    copied_owners: int = 3,
) -> DataFrame:
    """Find the secrets of every text and judge them by who holds them.

    Returns one row per row of `docs`: the id column and `findings`, an array
    of `(kind, start, end, repositories, owners, copied)` by start, then kind.
    `kind` is one of KINDS; `copied` is true if `copied_owners` owners or more
    hold the same secret. Random-looking strings that are copied are left out,
    pattern findings never. A missing text is empty and has no findings; a
    missing owner or repository counts as one more. Repeated rows each get
    their findings; a repository copied within one owner counts once as owner.
    """
    names = [F.coalesce((col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in (repository, owner)]
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(
        col(id_col).alias("id"), names[0].alias("repository"), names[1].alias("owner"), col(text_col).alias("text")
    )
    scanned = texts.mapInArrow(_scan, f"id {kind}, repository string, owner string, found {_FOUND}")
    scanned = saved(scanned.withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = scanned.select("row", "repository", "owner", F.explode("found").alias("f"))
    holders = each.select("f.value", "repository", "owner").distinct()
    repositories = holders.select("value", "repository").distinct().groupBy("value").agg(F.count("*").alias("repositories"))
    owners = holders.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
    held = repositories.join(owners, "value").withColumnRenamed("value", "v")
    copied = F.col("owners") >= copied_owners
    finding = F.struct(
        F.col("f.start"),
        F.col("f.kind").alias("rank"),
        F.col("f.end"),
        F.element_at(F.array(*map(F.lit, KINDS)), F.col("f.kind") + 1).alias("kind"),
        "repositories",
        "owners",
        copied.alias("copied"),
    )
    judged = (
        each.join(held, F.col("f.value") == F.col("v"))
        .where((F.col("f.kind") < KINDS.index("owned")) | ~copied)
        .groupBy(F.col("row").alias("found_row"))
        .agg(F.array_sort(F.collect_list(finding)).alias("findings"))
    )
    return scanned.join(judged, F.col("row") == F.col("found_row"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce(
            F.transform(
                "findings",
                lambda f: F.struct(f.kind.alias("kind"), f.start.alias("start"), f.end.alias("end"),
                                   f.repositories.alias("repositories"), f.owners.alias("owners"), f.copied.alias("copied")),
            ),
            F.array(),
        ).alias("findings"),
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of all `documents`; a document's source stands for repository and owner."""
    found = scan_secrets(load(spark, tables_dir, "documents"))
    base = F.filter("findings", lambda f: f.kind != "owned")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")

    def count(condition) -> Column:
        return F.size(F.filter("findings", condition)).cast("long")

    def of_kind(kind: str):
        return lambda f: f.kind == kind

    return found.select(
        "doc_id",
        *[count(of_kind(k)).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        count(lambda f: f.copied).alias("n_copied"),
        count(lambda f: ~f.copied).alias("n_owner_specific"),
    )
