"""Numbering and labelling queries: gap-free row numbers and prefixed labels.

Numbers are computed in parallel by `add_row_number` (bucketed by sampled
split points, counted, offset), never by a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.combine import join_tables
from tablewright.operators.dedupe import deduplicate
from tablewright.operators.filtering import filter_table, preview, project
from tablewright.operators.sequence import add_row_number, add_sequence
from tablewright.sources.csv import write_csv
from tablewright.plans.tables import cut_lineage, load, work_folder


def global_row_number_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Every visit numbered 1..N by arrival time, then visit number."""
    visits = project(load(spark, tables, "visits"), ["visit_id", "received_at"])
    return add_row_number(visits, ["received_at", "visit_id"], "row_num")


GLOBAL_ROW_NUMBER_VISITS_SQL = (
    "SELECT visit_id, received_at, row_number() OVER (ORDER BY received_at, visit_id) AS row_num "
    "FROM visits"
)


def zero_pad_truncate(spark: SparkSession, tables: str) -> DataFrame:
    """Places numbered by code, rendered as exactly two digits, longer numbers cut."""
    places = project(load(spark, tables, "places"), ["place"])
    return add_sequence(places, 2, "", ["place"], name="seq", overflow="truncate")


ZERO_PAD_TRUNCATE_SQL = (
    "SELECT place, CASE WHEN length(n) >= 2 THEN left(n, 2) ELSE lpad(n, 2, '0') END AS seq "
    "FROM (SELECT place, CAST(row_number() OVER (ORDER BY place) AS VARCHAR) AS n FROM places)"
)


def prefix_labels_widen(spark: SparkSession, tables: str) -> DataFrame:
    """Places labelled 'PL-' and a three-digit number, wider numbers kept whole."""
    places = project(load(spark, tables, "places"), ["place"])
    return add_sequence(places, 3, "PL-", ["place"], name="label")


PREFIX_LABELS_WIDEN_SQL = (
    "SELECT place, printf('PL-%03d', row_number() OVER (ORDER BY place)) AS label FROM places"
)


def filter_then_sequence_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Phone visits labelled 'PH' and nine digits in order of arrival."""
    phone = filter_table(
        load(spark, tables, "visits"), ["visit_id", "received_at"], basic="channel = 'phone'"
    )
    return add_sequence(phone, 9, "PH", ["received_at", "visit_id"], name="label")


FILTER_THEN_SEQUENCE_LABELS_SQL = (
    "SELECT visit_id, received_at, printf('PH%09d', row_number() OVER (ORDER BY received_at, visit_id)) "
    "AS label FROM visits WHERE channel = 'phone'"
)


def dedupe_then_sequence_labels(spark: SparkSession, tables: str) -> DataFrame:
    """One label per distinct non-NULL contact number, in order of the number as text."""
    ids = deduplicate(
        filter_table(load(spark, tables, "contacts"), ["id"], basic=F.col("id").isNotNull())
    )
    # The distinct numbers are computed once and read by each numbering pass.
    return add_sequence(cut_lineage(ids), 9, "C", ["id"], name="label")


DEDUPE_THEN_SEQUENCE_LABELS_SQL = (
    "SELECT id, printf('C%09d', row_number() OVER (ORDER BY id)) AS label "
    "FROM (SELECT DISTINCT id FROM contacts WHERE id IS NOT NULL)"
)


def first_phone_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Each contact's first phone visit with a known time, labelled in visit order.

    Filter, join, de-duplicate, label: phone visits with a visit time are
    joined to the distinct contact numbers (so repeated contact records do
    not multiply the rows), one row per contact is kept (earliest visit time,
    then arrival, then visit number) and the kept rows are labelled 'PH' and
    eight digits by visit number.
    """
    visits = filter_table(
        load(spark, tables, "visits"),
        ["visit_id", "id", "visited_at", "received_at"],
        basic="channel = 'phone' AND visited_at IS NOT NULL",
    )
    known = deduplicate(project(load(spark, tables, "contacts"), ["id"]))
    joined = join_tables(
        visits, known, "table1.id = table2.id", ["visit_id", "visited_at", "received_at"], ["id"]
    )
    first = deduplicate(joined, ["t2_id"], ["t1_visited_at", "t1_received_at", "t1_visit_id"])
    # The join and de-duplication run once; numbering reads the saved rows.
    first = cut_lineage(project(first, ["t1_visit_id", "t1_visited_at", "t2_id"]))
    return add_sequence(first, 8, "PH", ["t1_visit_id"], name="seq")


def first_phone_visit_labels(spark: SparkSession, tables: str) -> DataFrame:
    """`first_phone_visits` as a job: the labelled rows are written as CSV to a
    new folder and previewed (20 rows); the labelled rows are returned."""
    labelled = first_phone_visits(spark, tables)
    write_csv(labelled, work_folder(spark, "first_phone_visit_labels"))
    preview(labelled, 20).collect()
    return labelled


FIRST_PHONE_VISIT_LABELS_SQL = (
    "SELECT t1_visit_id, t1_visited_at, t2_id, printf('PH%08d', row_number() OVER (ORDER BY t1_visit_id)) "
    "AS seq FROM (SELECT v.visit_id AS t1_visit_id, v.visited_at AS t1_visited_at, c.id AS t2_id "
    "FROM visits v JOIN (SELECT DISTINCT id FROM contacts) c ON v.id = c.id "
    "WHERE v.channel = 'phone' AND v.visited_at IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY v.visited_at, v.received_at, v.visit_id) = 1)"
)
