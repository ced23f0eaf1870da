"""Records of one entity registered more than once under different ids.

Exact de-duplication misses a person who signs up again under a new number
with the name retyped. `shared_identity` groups rows by match keys (for
example a loosely compared name and e-mail) and returns the rows of every
group that holds more than one distinct id, with the group's id count. The
groups are found by an aggregate (partially on the map side) and the rows by
a join back on the keys, so no group is ever collected into one row, and no
pairs are formed. `linked_records` goes further: it follows shared keys through
any number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col, fresh_name
from tablewright.operators.components import components


def shared_identity(
    df: DataFrame, id_col: str, keys: Sequence[Column], count_name: str = "ids_in_group"
) -> DataFrame:
    """Rows of `df` whose match keys are shared by more than one distinct id.

    Rows with a NULL key are never matched. Returns every column of `df` plus
    `count_name`, the number of distinct non-NULL ids holding those keys.
    Repeated rows repeat.
    """
    names = [fresh_name(df, f"match{i}") for i in range(len(keys))]
    keyed = df.select(*[col(c) for c in df.columns], *[k.alias(n) for k, n in zip(keys, names)])
    for n in names:
        keyed = keyed.where(col(n).isNotNull())
    groups = (
        keyed.groupBy(*names)
        .agg(F.countDistinct(col(id_col)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
    return keyed.join(groups, names).select(*[col(c) for c in df.columns], col(count_name))


def linked_records(df: DataFrame, record: str, keys: Sequence[str], group: str = "person") -> DataFrame:
    """Group records that share a key, directly or through other records.

    `record` names a record, by text, and may repeat over rows; a row without it
    still links the keys it holds. NULL keys link nothing. Returns one row per
    record: `record`, `group` (the smallest record of its group) and `records`
    (the size of that group).
    """
    # Records sort before keys, so a group with any record is named by its smallest one.
    held = df.select(
        F.concat(F.lit("a"), col(record)).alias("record"),
        F.array_compact(F.array(*[F.concat(F.lit(f"b{i}:"), col(k)) for i, k in enumerate(keys)])).alias("keys"),
    )
    # A row without a record stands for its first key.
    holders = held.select(F.coalesce("record", F.col("keys")[0]).alias("holder"), F.explode("keys").alias("key"))
    # Most keys have one holder and link nothing. The holders of others are linked to the smallest of them.
    shared = holders.groupBy("key").agg(F.min("holder").alias("first"), F.max("holder").alias("last")).where("first < last")
    found = components(holders.join(shared, "key").select(F.col("holder").alias("a"), F.col("first").alias("b")))
    linked = found.where("node LIKE 'a%'").select(F.substr("node", F.lit(2)).alias("linked"), "component")
    sizes = linked.groupBy(F.col("component").alias("smallest")).agg(F.count(F.lit(1)).alias("size"))
    # Each group has one size, so Spark leaves this join out where sizes aren't used.
    linked = linked.join(sizes, F.col("component") == F.col("smallest"), "left").select("linked", "component", "size")
    records = df.select(col(record).alias("record")).where("record IS NOT NULL").distinct()
    return records.join(linked, F.col("record") == F.col("linked"), "left").select(
        F.col("record").alias(record),
        F.coalesce(F.substr("component", F.lit(2)), "record").alias(group),
        F.coalesce("size", F.lit(1)).alias("records"),
    )


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of texts that are equal or differ by one character inserted, removed or replaced.

    Both tables have one text column. Returns the distinct pairs as `left` and
    `right`, with `edits`, 0 or 1. Empty and missing texts match nothing.

    Two such texts share a spelling once at most one character is taken out of
    each, so candidates are found by an equality join on those spellings; all
    pairs are never compared. Spellings and texts are moved as 64-bit hashes, and
    the texts of candidates are then fetched and compared, so that hashes which
    agree by chance do no harm.
    """

    def texts(df: DataFrame, name: str) -> DataFrame:
        return df.select(col(df.columns[0]).alias(name)).where(F.col(name) != "").distinct()

    def spellings(df: DataFrame, name: str) -> DataFrame:
        places = F.sequence(F.lit(1), F.length(name))
        shorter = F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
        every = F.array_distinct(F.concat(F.array(name), shorter))
        keys = F.transform(every, lambda spelling: F.xxhash64(spelling))
        return df.select(F.xxhash64(name).alias(f"{name}_id"), F.explode(keys).alias(f"{name}_key"))

    left, right = texts(left, "left"), texts(right, "right")
    candidates = spellings(left, "left").join(spellings(right, "right"), F.col("left_key") == F.col("right_key"))
    pairs = candidates.select("left_id", "right_id").distinct()
    pairs = pairs.join(left, F.col("left_id") == F.xxhash64("left")).join(right, F.col("right_id") == F.xxhash64("right"))
    return pairs.select("left", "right", F.levenshtein("left", "right", 1).alias("edits")).where("edits >= 0")
