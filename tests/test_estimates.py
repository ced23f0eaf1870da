"""Approximate distinct counts stay within 3% of the exact counts."""

from __future__ import annotations

import pytest

from helpers import sql_rows
from tablewright.plans import dedupes


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_distinct_contact_ids_estimate(spark, request, which):
    tables = request.getfixturevalue(which)
    est = dedupes.approx_distinct_contact_ids(spark, tables).first()[0]
    (exact,), = sql_rows(tables, "SELECT count(DISTINCT id) FROM contacts")[0]
    assert abs(est - exact) <= 0.03 * exact


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_visit_summary_estimate(spark, request, which):
    tables = request.getfixturevalue(which)
    total, est = dedupes.approx_dedupe_summary_visits(spark, tables).first()
    (rows, exact), = sql_rows(tables, "SELECT count(*), count(DISTINCT visit_id) FROM visits")[0]
    assert total == rows
    assert abs(est - exact) <= 0.03 * exact


def test_estimates_are_zero_on_empty_input(spark, small_tables):
    from tablewright.operators.dedupe import approx_dedupe_summary, approx_distinct

    empty = spark.read.parquet(f"{small_tables}/visits.parquet").limit(0)
    assert approx_distinct(empty, "id", "n").first()[0] == 0
    assert tuple(approx_dedupe_summary(empty, "visit_id").first()) == (0, 0)
