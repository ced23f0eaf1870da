"""Joins along an axis, such as time or an amount: values in ranges, and what came last before.

Spark has no plan of its own for either. A join on a range alone compares every
pair of rows, and a window over a key sorts all rows of that key in one task.
Both are cut into bins here, so that Spark joins and sorts by key and bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampNTZType, TimestampType

from tablewright.functions.names import as_names, col, expand_star

#: Places beyond this are taken as the same; ranges to infinity end here.
FARTHEST = 1 << 61
_DAY = 86_400_000_000


def place_on_axis(value: Column, kind: DataType) -> Column:
    """A whole number that never falls as `value` grows: its whole part, day or microsecond."""
    if isinstance(kind, NumericType):
        near = F.greatest(F.lit(-float(FARTHEST)), F.least(F.lit(float(FARTHEST)), value.cast("double")))
        return F.floor(near).cast("long")
    days = F.datediff(value.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    if isinstance(kind, DateType):
        return days
    if isinstance(kind, TimestampType):
        return F.unix_micros(value)
    if isinstance(kind, TimestampNTZType):
        seconds = F.hour(value) * 3600 + F.minute(value) * 60
        return days * _DAY + seconds.cast("long") * 1_000_000 + (F.extract(F.lit("second"), value) * 1_000_000).cast("long")
    raise ValueError(f"values of type {kind.simpleString()} cannot lie in a range")


def _place(df: DataFrame, name: str) -> Column:
    return place_on_axis(col(name), df.select(col(name)).schema[0].dataType)


def range_join(
    left: DataFrame,
    right: DataFrame,
    value: str,
    low: str,
    high: str,
    left_columns: Sequence[str] = ("*",),
    right_columns: Sequence[str] = ("*",),
    equal: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Pairs of rows where `value` of `left` lies between `low` and `high` of `right`, both included.

    `equal` adds pairs of columns that must be equal. Output columns are named as
    in `join_tables`. Null and reversed ranges match nothing; repeated rows multiply.

    A range is put into bins twice as wide as itself at most, so it touches one or
    two, however long it is. Each value looks into one bin for each width that occurs.
    """
    first, last = _place(right, low), _place(right, high)
    spread = F.when(first == last, 0).otherwise(F.length(F.bin(last - first)))
    ranges = right.where(col(low) <= col(high)).select(F.struct("*").alias("r"), spread.alias("level"), first.alias("a"), last.alias("b"))

    def bin_of(place: str) -> Column:
        return F.call_function("shiftright", F.col(place), F.col("level"))

    edges = F.array_distinct(F.array(bin_of("a"), bin_of("b")))
    ranges = ranges.select("r", F.col("level").alias("of_level"), F.explode(edges).alias("of_bin"))
    # At most 62 widths occur.
    levels = [r[0] for r in ranges.select("of_level").distinct().collect()]
    each = F.explode(F.array(*map(F.lit, levels)) if levels else F.array().cast("array<int>"))
    values = left.where(col(value).isNotNull()).select(F.struct("*").alias("l"), _place(left, value).alias("v"), each.alias("level"))
    same = (F.col("level") == F.col("of_level")) & (bin_of("v") == F.col("of_bin"))
    for a, b in equal:
        same &= F.col("l")[a] == F.col("r")[b]
    inside = F.col("l")[value].between(F.col("r")[low], F.col("r")[high])
    return values.join(ranges, same & inside).select(
        *[F.col("l")[c].alias(f"t1_{c}") for c in expand_star(left, as_names(left_columns))],
        *[F.col("r")[c].alias(f"t2_{c}") for c in expand_star(right, as_names(right_columns))],
    )


def last_before(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    order: Sequence[str] = (),
    bucket: str = "day",
) -> DataFrame:
    """Each row of `left` with the latest row of `right` that has the same keys and an earlier time.

    Both have the `keys` and `time` under the same names. Of rows with equal times
    the largest by `order`, then by `columns`, is taken. Adds a struct `last` with
    the time, the `order` and the `columns` of that row; it is null if there is none,
    or if a key or the time is null. Every row of `left` comes back once.

    Rows are sorted within a key and a time bucket (a unit of `date_trunc`). What a
    bucket takes over from earlier ones is found among one row per key and bucket.
    """
    names = list(dict.fromkeys([time, *order, *columns]))
    usable = F.col("key_is_known") & col(time).isNotNull()
    known = F.lit(True)
    for k in keys:
        known &= col(k).isNotNull()
    at = F.date_trunc(bucket, col(time)).alias("bucket")
    rows = left.select(F.struct("*").alias("own"), *map(col, keys), col(time), known.alias("key_is_known"), at)
    earlier = right.where(known & col(time).isNotNull()).select(
        *map(col, keys), col(time), F.lit(True).alias("key_is_known"), at, F.struct(*map(col, names)).alias("candidate")
    )
    both = rows.where(usable).unionByName(earlier, allowMissingColumns=True)
    # Rows of the same time are no earlier: those that ask come before those that answer.
    running = Window.partitionBy(*map(col, keys), "bucket").orderBy(col(time), F.col("own").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asked = both.withColumn("inside", F.max("candidate").over(running)).where("own is not null")
    per_bucket = both.groupBy(*map(col, keys), "bucket").agg(F.max("candidate").alias("latest"))
    before = Window.partitionBy(*map(col, keys)).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*map(col, keys), "bucket", F.max("latest").over(before).alias("carried"))
    found = asked.join(carried, [*keys, "bucket"], "left").select("own", F.coalesce("inside", "carried").alias("last"))
    return found.unionByName(rows.where(~usable).select("own"), allowMissingColumns=True).select("own.*", "last")
