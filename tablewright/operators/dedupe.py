"""De-duplication with an exact account of what was dropped.

Whole-row mode (`keys=None`) keeps one copy of each distinct row, NULL equal
to NULL. Keyed mode keeps one whole row per key: the smallest under
`order_by`, then under the remaining columns in table order, NULLs first, so
the survivor is the same on every run.

Every result is built from aggregates, never from a window over a key, so a
key holding a third of all rows is reduced on the map side instead of being
sorted in one task:

* identical rows are first collapsed into `(row, copies)`;
* the survivor of each key is a `min` over a struct, a partial aggregate;
* rows are tagged by joining back to the survivors on the key, which adaptive
  execution either broadcasts (when it measures the survivors small) or
  splits on skewed keys;
* dropped copies are regenerated from their counts in bounded pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tablewright.functions.names import (
    as_names,
    col,
    fresh_name,
    own_names,
    require_groupable,
    to_column,
)
from tablewright.operators.bags import count_copies, replicate_rows

KEPT = "kept"
DROPPED = "dropped"

def _encode_maps(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace top-level map columns by their entries sorted by key.

    Equal maps give equal entry arrays, which Spark can group and compare, so
    rows with map payloads can be de-duplicated exactly.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, MapType)]
    if not maps:
        return df, []
    return df.select(
        *[F.array_sort(F.map_entries(col(c))).alias(c) if c in maps else col(c) for c in df.columns]
    ), maps


def _decode_maps(df: DataFrame, maps: list[str]) -> DataFrame:
    if not maps:
        return df
    return df.select(*[F.map_from_entries(col(c)).alias(c) if c in maps else col(c) for c in df.columns])


def _order_exprs(order_by: str | Column | Iterable[str | Column] | None) -> list[Column]:
    if order_by is None:
        return []
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [to_column(c) for c in order_by]


def _keys(df: DataFrame, keys: str | Sequence[str] | None) -> list[str]:
    names = as_names(keys)
    require_groupable(df, names)
    return names


def _survivors(
    weighted: DataFrame, keys: list[str], order_by: list[Column], copies: str
) -> tuple[DataFrame, str, list[str]]:
    """One row per key holding the survivor's non-key values in a struct."""
    rest = [c for c in weighted.columns if c not in keys and c != copies]
    ordering = [o.alias(f"o{i}") for i, o in enumerate(order_by)]
    values = [col(c).alias(f"v{i}") for i, c in enumerate(rest)]
    best = fresh_name(weighted, "survivor")
    survivors = weighted.groupBy(*[col(k) for k in keys]).agg(
        F.min(F.struct(*ordering, *values)).alias(best)
    )
    return survivors, best, rest


def _tag_weighted(
    df: DataFrame, keys: list[str], order_by: list[Column]
) -> tuple[DataFrame, str, str]:
    """Distinct rows of `df` with their copies and the copies that survive (0 or 1)."""
    weighted, copies = count_copies(df)
    kept = fresh_name(weighted, "kept_copies")
    if not keys:
        return weighted.withColumn(kept, F.lit(1).cast("long")), copies, kept
    survivors, best, rest = _survivors(weighted, keys, order_by, copies)
    key_names = [fresh_name(weighted, f"key{i}") for i in range(len(keys))]
    renamed = survivors.select(
        *[col(k).alias(n) for k, n in zip(keys, key_names)], col(best)
    )
    on = F.lit(True)
    for k, n in zip(keys, key_names):
        on = on & col(k).eqNullSafe(col(n))
    joined = weighted.join(renamed, on, "inner")
    same = F.lit(True)
    for i, c in enumerate(rest):
        same = same & col(c).eqNullSafe(col(best).getField(f"v{i}"))
    tagged = joined.select(
        *[col(c) for c in weighted.columns],
        F.when(same, F.lit(1)).otherwise(F.lit(0)).cast("long").alias(kept),
    )
    return tagged, copies, kept


def _survivors_by_row_id(
    df: DataFrame, keys: list[str], order_by: list[Column], row_id: str
) -> DataFrame:
    """The row ids of the survivors, when `row_id` is unique per row."""
    ordering = [o.alias(f"o{i}") for i, o in enumerate(order_by)]
    best = fresh_name(df, "survivor")
    return df.groupBy(*[col(k) for k in keys]).agg(
        F.min(F.struct(*ordering, col(row_id).alias("rid"))).alias(best)
    ).select(col(best).getField("rid").alias(fresh_name(df, "kept_id")))


def _tag_by_row_id(
    df: DataFrame, keys: list[str], order: list[Column], row_id: str, outcome: str
) -> DataFrame:
    """Tag rows kept or dropped when `row_id` is unique per row.

    Rows with equal keys have equal 64-bit key hashes, so a row whose hash no
    other row shares is kept. Only hashes are counted over the whole table; the
    (possibly long) keys are fetched and grouped for shared hashes alone, which
    also tells apart different keys that merely collide.
    """
    key_hash, shared_hash = fresh_name(df, "key_hash"), fresh_name(df, "shared_hash")
    hashed = df.withColumn(key_hash, F.xxhash64(*[col(k) for k in keys]))
    shared = hashed.groupBy(col(key_hash).alias(shared_hash)).count().where("count > 1").drop("count")
    suspects = hashed.join(shared, col(key_hash) == col(shared_hash), "left_semi")
    kept_ids = _survivors_by_row_id(suspects, keys, order, row_id)
    survivor = kept_ids.columns[0]
    lost_id = fresh_name(df, "lost_id")
    lost = suspects.join(kept_ids, col(row_id) == col(survivor), "left_anti").select(col(row_id).alias(lost_id))
    return df.join(lost, col(row_id) == col(lost_id), "left").select(
        *[col(c) for c in df.columns],
        F.when(col(lost_id).isNull(), F.lit(KEPT)).otherwise(F.lit(DROPPED)).alias(outcome),
    )


def dedupe_audit(
    df: DataFrame,
    keys: str | Sequence[str] | None = None,
    order_by: str | Column | Iterable[str | Column] | None = None,
    outcome: str = "outcome",
    row_id: str | None = None,
) -> DataFrame:
    """Every input row once, with `outcome` 'kept' or 'dropped'.

    Exactly one row of each key (of each distinct row in whole-row mode) is
    'kept'. Without the outcome column the result equals the input as a bag.
    `row_id` names a column unique per row; when given, survivors are found by
    id, and only rows whose key hash is shared are grouped on the keys
    themselves, which keeps long keys such as document texts off the network.
    """
    keys_ = _keys(df, keys)
    order = _order_exprs(order_by)
    df, maps = _encode_maps(df)
    if row_id is not None and keys_:
        return _decode_maps(_tag_by_row_id(df, keys_, order, row_id, outcome), maps)
    tagged, copies, kept = _tag_weighted(df, keys_, order)
    number = fresh_name(tagged, "copy_number")
    copies_out = replicate_rows(tagged, copies, index=number)
    first_kept = (col(kept) == 1) & (col(number) == 1)
    out = copies_out.select(
        *[col(c) for c in df.columns],
        F.when(first_kept, F.lit(KEPT)).otherwise(F.lit(DROPPED)).alias(outcome),
    )
    return _decode_maps(out, maps)


def deduplicate(
    df: DataFrame,
    keys: str | Sequence[str] | None = None,
    order_by: str | Column | Iterable[str | Column] | None = None,
) -> DataFrame:
    """One row per key, or one copy of each distinct row when `keys` is None."""
    keys_ = _keys(df, keys)
    df, maps = _encode_maps(df)
    return _decode_maps(_deduplicate_exact(df, keys_, order_by), maps)


def _deduplicate_exact(
    df: DataFrame, keys_: list[str], order_by: str | Column | Iterable[str | Column] | None
) -> DataFrame:
    if not keys_:
        return df.distinct()
    order = _order_exprs(order_by)
    rest = [c for c in df.columns if c not in keys_]
    ordering = [o.alias(f"o{i}") for i, o in enumerate(order)]
    values = [col(c).alias(f"v{i}") for i, c in enumerate(rest)]
    best = fresh_name(df, "survivor")
    survivors = df.groupBy(*[col(k) for k in keys_]).agg(
        F.min(F.struct(*ordering, *values)).alias(best)
    )
    by_name = {c: col(c) for c in keys_}
    by_name.update({c: col(best).getField(f"v{i}").alias(c) for i, c in enumerate(rest)})
    return survivors.select(*[by_name[c] for c in df.columns])


def dropped_duplicates(
    df: DataFrame,
    keys: str | Sequence[str] | None = None,
    order_by: str | Column | Iterable[str | Column] | None = None,
) -> DataFrame:
    """Every copy that `deduplicate` removes: a key with k rows gives k-1 rows."""
    keys_ = _keys(df, keys)
    order = _order_exprs(order_by)
    df, maps = _encode_maps(df)
    tagged, copies, kept = _tag_weighted(df, keys_, order)
    data = [col(c) for c in df.columns]
    dropped = tagged.select(*data, (col(copies) - col(kept)).alias(copies))
    return _decode_maps(replicate_rows(dropped, copies), maps)


def dedupe_summary(
    df: DataFrame,
    keys: str | Sequence[str] | None = None,
    order_by: str | Column | Iterable[str | Column] | None = None,
    id_cols: str | Sequence[str] | None = None,
) -> DataFrame:
    """One row: total_rows, deduped_rows (keys or distinct rows), dropped_rows.

    By default dropped_rows = total_rows - deduped_rows. With `id_cols`, it
    counts the rows `missing_by_id` reports instead (rows whose identity is
    absent from the kept rows), so the three need not add up. All are zero on
    empty input.
    """
    keys_ = _keys(df, keys)
    if id_cols is not None:
        kept = deduplicate(df, keys, order_by)
        reported = missing_by_id(df, kept, id_cols)
        tags = (
            df.select(F.lit(0).alias("part"))
            .unionByName(kept.select(F.lit(1).alias("part")))
            .unionByName(reported.select(F.lit(2).alias("part")))
        )
        return tags.agg(
            *[
                F.count(F.when(F.col("part") == i, F.lit(1))).cast("long").alias(name)
                for i, name in enumerate(["total_rows", "deduped_rows", "dropped_rows"])
            ]
        )
    if not keys_:
        df, _ = _encode_maps(df)
        keys_ = list(df.columns)
    n = fresh_name(df, "n")
    per_key = df.groupBy(*[col(k) for k in keys_]).agg(F.count(F.lit(1)).alias(n))
    totals = per_key.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("deduped_rows"),
    )
    return totals.select(
        "total_rows", "deduped_rows", (F.col("total_rows") - F.col("deduped_rows")).alias("dropped_rows")
    )


def dedupe_with_audit(
    df: DataFrame,
    keys: str | Sequence[str] | None = None,
    order_by: str | Column | Iterable[str | Column] | None = None,
    id_cols: str | Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """De-duplicate with an account of what was dropped: (kept, dropped, summary).

    `dropped` holds exactly the removed copies, or with `id_cols` the rows
    whose identity is absent from the kept rows. All three are lazy; persist
    `df` first when all three will be evaluated.
    """
    kept = deduplicate(df, keys, order_by)
    if id_cols is None:
        dropped = dropped_duplicates(df, keys, order_by)
    else:
        dropped = missing_by_id(df, kept, id_cols)
    return kept, dropped, dedupe_summary(df, keys, order_by, id_cols)


def missing_by_id(
    source: DataFrame, kept: DataFrame, id_cols: str | Sequence[str] = ("ID",)
) -> DataFrame:
    """Rows of `source` whose identity is absent from `kept`, identity first.

    Identity compares with `=`, so a NULL identity never matches and such rows
    are always returned. This is the "dropped" report of an audit of
    de-duplication by identity alone; unlike `dropped_duplicates`, it misses
    removed copies that share a kept identity.
    """
    require_groupable(source, as_names(id_cols))
    ids = own_names(source, as_names(id_cols))
    known = kept.select(*[col(c) for c in ids]).distinct()
    id_names = [fresh_name(source, f"id{i}") for i in range(len(ids))]
    renamed = known.select(*[col(c).alias(n) for c, n in zip(ids, id_names)])
    on = F.lit(True)
    for c, n in zip(ids, id_names):
        on = on & (col(c) == col(n))
    missing = source.join(renamed, on, "left_anti")
    rest = [c for c in source.columns if c not in ids]
    return missing.select(*[col(c) for c in ids + rest])


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row with an estimate of the distinct non-NULL values of `column`.

    HyperLogLog++ with relative standard deviation `rsd`; 0 on empty input.
    """
    return df.agg(F.approx_count_distinct(col(column), rsd=rsd).cast("double").alias(name))


def approx_dedupe_summary(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct keys, in one pass."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.approx_count_distinct(col(key), rsd=rsd).cast("double").alias("est_deduped_rows"),
    )
