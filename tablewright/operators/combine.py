"""Two-table joins and positional unions.

The two inputs are named `table1` and `table2` through DataFrame aliases, so
a condition can say `table1.id = table2.id`; no catalog view is registered, so
concurrent callers cannot see each other's tables. Output columns are the
chosen columns of `table1` renamed `t1_<name>`, then those of `table2`
renamed `t2_<name>`.

Equi-joins are planned by Catalyst: a side that AQE measures below the
broadcast threshold at run time is broadcast, otherwise both sides shuffle on
the key and a skewed key is split by AQE's skew-join handling. A condition
without any equality is a nested-loop join and grows with the product of the
two sides; keep one side small there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import as_names, col, contains_map, expand_star, fresh_name
from tablewright.operators.filtering import predicate

JOIN_TYPES = {
    "inner": "inner",
    "left": "left_outer",
    "left_outer": "left_outer",
    "right": "right_outer",
    "right_outer": "right_outer",
    "full": "full_outer",
    "full_outer": "full_outer",
    "outer": "full_outer",
    "left_semi": "left_semi",
    "semi": "left_semi",
    "left_anti": "left_anti",
    "anti": "left_anti",
}

LEFT_NAME = "table1"
RIGHT_NAME = "table2"


def _prefixed(alias: str, prefix: str, df: DataFrame, columns: Sequence[str]) -> list[Column]:
    names = expand_star(df, as_names(columns))
    return [F.col(f"{alias}.`{c.replace('`', '``')}`").alias(prefix + c) for c in names]


def join_tables(
    left: DataFrame,
    right: DataFrame,
    on: str | Column,
    left_columns: Sequence[str] = (),
    right_columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join `left` (as `table1`) with `right` (as `table2`) on one condition.

    `on` is one SQL boolean expression (or a Column) that may use every column
    of both inputs. NULL keys do not match under `=`; repeated keys multiply.
    `how` is one of inner, left, right, full, left_semi, left_anti. Semi and
    anti joins see only the left side, so `right_columns` must be empty.
    The same DataFrame may be passed on both sides for a self-join.
    """
    join_type = JOIN_TYPES.get(how.lower() if isinstance(how, str) else how)
    if join_type is None:
        raise ValueError(f"unknown join type {how!r}; use one of {sorted(set(JOIN_TYPES))}")
    if join_type in ("left_semi", "left_anti") and as_names(right_columns):
        raise ValueError(f"a {how} join returns only left columns; right_columns must be empty")
    condition = predicate(on)
    l = left.alias(LEFT_NAME)
    r = right.alias(RIGHT_NAME)
    left_select = _prefixed(LEFT_NAME, "t1_", left, left_columns)
    right_select = _prefixed(RIGHT_NAME, "t2_", right, right_columns)
    if join_type in ("right_outer", "full_outer"):
        matched = l.join(r, condition, "inner" if join_type == "right_outer" else "left_outer")
        return matched.select(*left_select, *right_select).unionByName(
            _unmatched_right(left, r, condition, left_columns, right_select)
        )
    joined = l.join(r, condition, join_type)
    if join_type in ("left_semi", "left_anti"):
        return joined.select(*left_select)
    return joined.select(*left_select, *right_select)


def _used_columns(left: DataFrame, r: DataFrame, condition: Column) -> list[str]:
    """The columns of `left` without which the condition cannot be resolved."""
    used = []
    for name in left.columns:
        try:
            left.drop(name).alias(LEFT_NAME).join(r, condition).schema
        except AnalysisException:
            used.append(name)
    return used


def _unmatched_right(
    left: DataFrame, r: DataFrame, condition: Column, left_columns: Sequence[str], right_select: list[Column]
) -> DataFrame:
    """Right rows without a match, with NULL for the chosen left columns.

    Adaptive execution can split a skewed key on the left side of an inner or
    left outer join, but of a right or full outer join it can't. Those are run as
    one of the former plus these rows. Whether a row matches depends only on the
    left columns in the condition, so their distinct values are enough: a hot key
    is one row there.
    """
    types = {f.name.lower(): f.dataType for f in left.schema.fields}
    used = _used_columns(left, r, condition)
    known = left.select(*[col(c) for c in used], F.lit(1).alias(fresh_name(left, "any")))
    if not any(contains_map(types[c.lower()]) for c in used):
        known = known.distinct()
    nulls = [
        F.lit(None).cast(types[c.lower()]).alias("t1_" + c) for c in expand_star(left, as_names(left_columns))
    ]
    return r.join(known.alias(LEFT_NAME), condition, "left_anti").select(*nulls, *right_select)


def union_tables(
    left: DataFrame,
    right: DataFrame,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
) -> DataFrame:
    """Stack two projections by position, keeping duplicates (UNION ALL).

    The i-th chosen column of `right` goes under the i-th chosen column of
    `left`; output names come from the left side as `t1_<name>`. Lists of
    unequal length are an error. Where a pair of columns differs in type and
    one of them is text, both are taken as text, which is how the values read
    in a text table.
    """
    lnames = expand_star(left, as_names(left_columns))
    rnames = expand_star(right, as_names(right_columns))
    if len(lnames) != len(rnames):
        raise ValueError(
            f"a union needs equally many columns on both sides, got {len(lnames)} and {len(rnames)}"
        )
    ltypes = {f.name.lower(): f.dataType for f in left.schema.fields}
    rtypes = {f.name.lower(): f.dataType for f in right.schema.fields}
    lcols, rcols = [], []
    for a, b in zip(lnames, rnames):
        ca, cb = col(a), col(b)
        ta, tb = ltypes.get(a.lower()), rtypes.get(b.lower())
        if ta is not None and tb is not None and ta != tb:
            if ta.typeName() == "string" or tb.typeName() == "string":
                ca, cb = ca.cast("string"), cb.cast("string")
        lcols.append(ca.alias("t1_" + a))
        rcols.append(cb.alias("t1_" + a))
    return left.select(*lcols).union(right.select(*rcols))
