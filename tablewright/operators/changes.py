"""What changed between two deliveries of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import as_names, col, require_groupable

#: Keys are first compared in this many groups.
GROUPS = 1 << 16


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A 64-bit digest of some columns that tells NULL from any value and its place."""
    return F.xxhash64(*[c for name in columns for c in (col(name).isNull(), col(name))])


def compare_by_key(
    before: DataFrame, after: DataFrame, key: str | Sequence[str], columns: str | Sequence[str] | None = None
) -> DataFrame:
    """Rows that were added, removed or changed, for tables with one row per key.

    Returns the key, `change` ('added', 'removed' or 'changed') and
    `changed_columns`, the names of the columns that differ joined by commas.
    NULL equals NULL, also in keys. Rows that stayed the same are left out.

    Keys are dealt out to groups whose digests are added up first. Only rows of
    groups that differ are shuffled, so two deliveries with few changes are
    compared at the cost of reading them.
    """
    keys = as_names(key)
    names = as_names(columns) or [c for c in before.columns if c not in keys]
    require_groupable(before, [*keys, *names])
    group = F.pmod(row_digest(before, keys), F.lit(GROUPS)).cast("int")
    digest = row_digest(before, [*keys, *names]).cast("decimal(38,0)")

    def sums(df: DataFrame, sign: int) -> DataFrame:
        return df.groupBy(group.alias("group")).agg(F.sum(digest * sign).alias("digest"), F.sum(F.lit(sign)).alias("rows"))

    both = sums(before, -1).unionByName(sums(after, 1))
    changed = both.groupBy("group").agg(F.sum("digest").alias("digest"), F.sum("rows").alias("rows"))
    # At most GROUPS numbers.
    changed = F.broadcast(changed.where("digest <> 0 or rows <> 0").select(F.col("group").alias("changed_group")))

    def side(df: DataFrame, name: str) -> DataFrame:
        chosen = df.join(changed, group == F.col("changed_group"), "left_semi")
        return chosen.select(*map(col, keys), F.struct(*map(col, names)).alias(name))

    pairs = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    pairs = pairs.groupBy(*map(col, keys)).agg(*[F.first(n, ignorenulls=True).alias(n) for n in ("before", "after")])
    differing = [F.when(~F.col("before")[n].eqNullSafe(F.col("after")[n]), F.lit(n)) for n in names]
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    listed = F.when(change == "changed", F.concat_ws(",", *differing))
    return pairs.select(*map(col, keys), change.alias("change"), listed.alias("changed_columns")).where(
        "change <> 'changed' or changed_columns <> ''"
    )
