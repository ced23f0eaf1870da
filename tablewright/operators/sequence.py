"""Gap-free global row numbers and prefixed sequence labels, in parallel.

`row_number()` over a window without `partitionBy` sends every row to one
task. `add_row_number` gives the same numbers in parallel: Spark sorts the rows
once, each row notes its partition and its place there, and the sorted rows are
saved. A row's number is its place plus the rows of all earlier partitions, one
count per partition. A seeded random value after all other sort keys lets the
sort split identical rows, so a row repeated a billion times fills many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col, fresh_name, orderable_columns, to_column
from tablewright.functions.text import label
from tablewright.plans.tables import cut_lineage

# monotonically_increasing_id() holds the partition above this many bits.
PLACE_BITS = 33


def add_row_number(
    df: DataFrame,
    order_by: str | Column | Iterable[str | Column] = ("id",),
    name: str = "row_num",
) -> DataFrame:
    """Append `name`: 1..N without gaps in ascending `order_by`, NULLs first.

    Rows equal on `order_by` are ordered by the remaining columns. The sorted
    rows are saved in the session's checkpoint folder when this is called.
    """
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    order = [to_column(c) for c in order_by]
    if not order:
        raise ValueError("numbering needs at least one order_by column")
    if name in df.columns:
        df = df.drop(name)
    place, partition, offset = (fresh_name(df, stem) for stem in ("place", "partition", "offset"))
    ties = [col(c) for c in orderable_columns(df)]
    ranked = df.orderBy(*order, *ties, F.rand(seed=20240101))
    ranked = cut_lineage(ranked.withColumn(place, F.monotonically_increasing_id()))
    ranked = ranked.withColumn(partition, F.shiftright(place, PLACE_BITS))

    offsets, running = [], 0
    for row in sorted(ranked.groupBy(partition).count().collect()):
        offsets.append((row[0], running))
        running += row[1]
    starts = df.sparkSession.createDataFrame(offsets, f"`{partition}` long, `{offset}` long")
    position = col(place).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    numbered = ranked.join(F.broadcast(starts), partition)
    return numbered.select(*[col(c) for c in df.columns], (position + col(offset) + 1).alias(name))


def add_sequence(
    df: DataFrame,
    digits: int,
    prefix: str,
    order_by: str | Column | Iterable[str | Column] = ("id",),
    name: str = "sequence generator",
    overflow: str = "widen",
) -> DataFrame:
    """Append a label column: `prefix` then the row number padded to `digits`.

    Rows are numbered as by `add_row_number`. Under `overflow="widen"` a
    number wider than `digits` keeps all its digits; `"truncate"` cuts it to
    `digits` characters, so labels may then collide. An input column already
    called `name` is replaced; every other column is kept.
    """
    label(F.lit(1), prefix, digits, overflow)
    helper_df = df.drop(name) if name in df.columns else df
    number = fresh_name(helper_df, "sequence")
    numbered = add_row_number(helper_df, order_by, number)
    return numbered.withColumn(name, label(col(number), prefix, digits, overflow)).drop(number)
