"""Projection, row filters, sorting and previews.

All of these are lazy DataFrame transformations. Filters and projections
reach the file scan through Catalyst's pushdown and pruning, so a filter on a
parquet table reads only the columns it needs.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.names import as_names, col, expand_star, fresh_name, require_groupable, to_column


def project(
    df: DataFrame, columns: str | Sequence[str], prefix: str | None = None
) -> DataFrame:
    """Keep the listed columns in the listed order.

    Entries are exact column names or `*` for all columns. With `prefix`, each
    kept column `c` is renamed to `prefix + c`, whether or not names collide.
    """
    names = expand_star(df, as_names(columns))
    if prefix is None:
        return df.select(*[col(c) for c in names])
    return df.select(*[col(c).alias(prefix + c) for c in names])


def predicate(value: str | Column) -> Column:
    """A boolean condition from SQL expression text or a Column.

    Text must be one expression: a trailing `WHERE`, `ORDER BY` or `LIMIT` is
    a parse error, so a condition cannot smuggle in further clauses.
    """
    if isinstance(value, Column):
        return value
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"a predicate must be SQL expression text or a Column, got {value!r}")
    return F.expr(value)


def sort_columns(order_by: str | Column | Iterable[str | Column]) -> list[Column]:
    """Sort keys: names sort ascending with NULLs first, Columns pass through."""
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [to_column(c) for c in order_by]


# Seed of the random last sort key that spreads tied rows over tasks.
TIE_SEED = 17


def filter_table(
    df: DataFrame,
    columns: str | Sequence[str] | None = None,
    basic: str | Column | None = None,
    advanced: str | Column | None = None,
    order_by: str | Column | Iterable[str | Column] | None = None,
    spread_ties: bool = True,
) -> DataFrame:
    """Select, filter and sort one table.

    Rows are kept where the predicate is TRUE; FALSE and NULL are dropped.
    When both predicates are given, `advanced` replaces `basic`, which then has
    no effect. With neither, every row is kept. The predicate and the sort may
    use columns that are not selected. `columns=None` keeps all columns.

    Rows equal on all sort keys come in no fixed order. With `spread_ties`, a
    seeded random value is the last sort key, so Spark's range partitioning
    can split a heavily repeated sort key over many tasks instead of sorting
    and writing it in one.
    """
    if basic is not None and advanced is not None:
        warnings.warn(
            "both a basic and an advanced predicate were given; the advanced one is applied",
            stacklevel=2,
        )
    chosen = advanced if advanced is not None else basic
    out = df
    if chosen is not None:
        out = out.where(predicate(chosen))
    if order_by is not None:
        keys = sort_columns(order_by)
        if keys:
            out = out.orderBy(*keys, *([F.rand(TIE_SEED)] if spread_ties else []))
    if columns is not None:
        out = project(out, columns)
    return out


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first `n` rows; after a sort these are the top `n`."""
    if n < 0:
        raise ValueError("a preview size cannot be negative")
    return df.limit(n)


def preview_per_group(df: DataFrame, group: str | Sequence[str], n: int = 20) -> DataFrame:
    """`n` rows of every group, or all of a smaller one, each row with the same chance.

    The choice follows from the rows' values alone, so it is the same on every run
    however the table is stored. NULL forms a group like any value.

    Each row draws a number and the smallest draws stay. Equal rows cannot be told
    apart, so their number is counted and the smallest of that many draws are made
    directly. Tasks drop what is beyond the first `n` before rows are shuffled by group.
    """
    if n < 1:
        raise ValueError("a preview per group needs at least one row")
    groups = as_names(group)
    require_groupable(df, df.columns)
    count, draw, place = (fresh_name(df, name) for name in ("count", "draw", "place"))
    values = [c for name in df.columns for c in (col(name).isNull(), col(name))]

    def next_draw(drawn: Column, number: Column) -> Column:
        # Given the smallest draws so far, the next smallest of those left follows from one uniform number.
        uniform = F.shiftrightunsigned(F.xxhash64(number, *values), 11) / F.lit(float(1 << 53))
        before = F.coalesce(F.try_element_at(drawn, F.lit(-1)), F.lit(0.0))
        rest = (1 - before) * F.pow(1 - uniform, 1 / (col(count) - number + 1))
        return F.concat(drawn, F.array(1 - rest))

    copies = df.groupBy(*map(col, df.columns)).agg(F.count(F.lit(1)).alias(count))
    numbers = F.sequence(F.lit(1).cast("long"), F.least(col(count), F.lit(n)))
    drawn = copies.select(*map(col, df.columns), F.explode(F.aggregate(numbers, F.array().cast("array<double>"), next_draw)).alias(draw))
    first = Window.partitionBy(*map(col, groups)).orderBy(col(draw), F.xxhash64(*values))
    return drawn.withColumn(place, F.row_number().over(first)).where(col(place) <= n).select(*map(col, df.columns))
