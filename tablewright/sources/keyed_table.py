"""A table with one row per key that new rows are merged into.

A merge is a union of the stored and the new rows and one aggregate per key,
written to a new folder beside the old one. The table is the newest folder that
was finished, so a merge that stops halfway leaves it as it was, and merging the
same rows again changes nothing. Earlier folders stay for readers that still use
them. One merge may run at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col


def pick_per_key(rows: DataFrame, key: str, order: Sequence[str], keep: str = "largest") -> DataFrame:
    """One row per `key`: the largest (or smallest) by `order`, then by the
    remaining columns in table order, NULLs first."""
    rest = [c for c in rows.columns if c != key]
    ranking = F.struct(
        *[col(c).alias(f"o{i}") for i, c in enumerate(order)],
        *[col(c).alias(f"v{i}") for i, c in enumerate(rest)],
    )
    pick = F.max(ranking) if keep == "largest" else F.min(ranking)
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    return rows.groupBy(col(key)).agg(pick.alias("__pick")).select(
        col(key), *[F.col("__pick").getField(f"v{i}").alias(c) for i, c in enumerate(rest)]
    )


def _last_merge(spark: SparkSession, path: str) -> int:
    """The number of the last finished merge, 0 before the first."""
    try:
        return spark.read.parquet(f"{path}/finished").agg(F.max("merge")).first()[0] or 0
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return 0
        raise


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if nothing was ever merged into it."""
    last = _last_merge(spark, path)
    return spark.read.parquet(f"{path}/rows-{last}") if last else None


def merge_by_key(
    spark: SparkSession, updates: DataFrame, path: str, key: str, order: Sequence[str], keep: str = "largest"
) -> None:
    """Merge `updates` into the table at `path`, keeping one row per key."""
    number, stored = _last_merge(spark, path) + 1, read_keyed(spark, path)
    rows = updates if stored is None else stored.unionByName(updates)
    pick_per_key(rows, key, order, keep).write.mode("overwrite").parquet(f"{path}/rows-{number}")
    spark.createDataFrame([(number,)], "merge int").coalesce(1).write.mode("append").parquet(f"{path}/finished")
