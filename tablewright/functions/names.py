"""Column-name handling shared by every operator.

Names are always back-quoted before they reach Spark, so names with spaces,
dots, commas or back-quotes work as projections and keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quote(name: str) -> str:
    """Back-quote a column name, doubling any back-quote inside it."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A Column for an exact top-level name, never parsed as a path."""
    return F.col(quote(name))


def as_names(columns: str | Iterable[str] | None) -> list[str]:
    """Normalise a column argument: a bare string is one name, None is empty."""
    if columns is None:
        return []
    if isinstance(columns, str):
        return [columns]
    return list(columns)


def expand_star(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Replace each `*` entry by all columns of `df`, in table order."""
    out: list[str] = []
    for name in columns:
        if name == "*":
            out.extend(df.columns)
        else:
            out.append(name)
    return out


def own_names(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Each name as `df` spells it; Spark finds columns whatever their case."""
    spelled = {c.lower(): c for c in df.columns}
    return [c if c in df.columns else spelled.get(c.lower(), c) for c in names]


def to_column(value: str | Column) -> Column:
    """A name becomes an exact column reference; a Column passes through."""
    return col(value) if isinstance(value, str) else value


def fresh_name(df: DataFrame, stem: str) -> str:
    """A helper-column name that collides with no column of `df`."""
    taken = {c.lower() for c in df.columns}
    name = f"__{stem}"
    i = 0
    while name.lower() in taken:
        i += 1
        name = f"__{stem}_{i}"
    return name


def contains_map(dtype: DataType) -> bool:
    """True when a type holds a map anywhere; maps cannot be grouped or sorted."""
    if isinstance(dtype, MapType):
        return True
    if isinstance(dtype, ArrayType):
        return contains_map(dtype.elementType)
    if isinstance(dtype, StructType):
        return any(contains_map(f.dataType) for f in dtype.fields)
    return False


def orderable_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns usable in a tie-break order: every column without a map."""
    skip = {c.lower() for c in exclude}
    return [
        f.name
        for f in df.schema.fields
        if f.name.lower() not in skip and not contains_map(f.dataType)
    ]


def require_groupable(df: DataFrame, keys: Sequence[str]) -> None:
    """Reject map-typed keys, which Spark can neither group nor compare."""
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    for k in keys:
        dtype = types.get(k.lower())
        if dtype is None:
            raise ValueError(f"unknown column {k!r}; columns are {df.columns}")
        if contains_map(dtype):
            raise ValueError(f"column {k!r} holds a map and cannot be a key")
