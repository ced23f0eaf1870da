"""Select, filter, sort and preview queries over contacts, visits and places.

Every plan reads parquet, so Catalyst prunes the scan to the columns used and
pushes the filters into it. Text columns compare as text, by code point;
`to_number` reads spend the way a person typed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import to_number
from tablewright.operators.filtering import filter_table, preview, project
from tablewright.plans.jobs import PREVIEW_ROWS, save_as_csv
from tablewright.plans.tables import load, work_folder


def project_reorder_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts' city and id, in that order; every row kept."""
    return project(load(spark, tables, "contacts"), ["city", "id"])


PROJECT_REORDER_COLUMNS_SQL = "SELECT city, id FROM contacts"


def prefixed_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Place and category of every place, renamed with the table1 prefix."""
    return project(load(spark, tables, "places"), ["place", "category"], prefix="t1_")


PREFIXED_PROJECTION_SQL = "SELECT place AS t1_place, category AS t1_category FROM places"


def filter_no_predicate(spark: SparkSession, tables: str) -> DataFrame:
    """Contact id and name with no predicate: every row, repeats and NULLs kept."""
    return filter_table(load(spark, tables, "contacts"), ["id", "full_name"])


FILTER_NO_PREDICATE_SQL = "SELECT id, full_name FROM contacts"


def filter_spend_text_compare(spark: SparkSession, tables: str) -> DataFrame:
    """Visits whose spend text sorts after '50', compared as text."""
    return filter_table(load(spark, tables, "visits"), ["visit_id", "spend"], basic="spend > '50'")


FILTER_SPEND_TEXT_COMPARE_SQL = "SELECT visit_id, spend FROM visits WHERE spend > '50'"


def filter_spend_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Visits whose spend, read as a decimal number, exceeds 50."""
    return filter_table(
        load(spark, tables, "visits"), ["visit_id", "spend"], basic=to_number(F.col("spend")) > 50
    )


SPEND_NUMBER_SQL = (
    "CASE WHEN regexp_full_match({c}, ' *-?[0-9]+(\\.[0-9]+)? *') "
    "THEN CAST(trim({c}) AS DOUBLE) END"
)

FILTER_SPEND_NUMERIC_SQL = (
    "SELECT visit_id, spend FROM visits WHERE " + SPEND_NUMBER_SQL.format(c="spend") + " > 50"
)


def advanced_filter_override(spark: SparkSession, tables: str) -> DataFrame:
    """Both predicates given: the advanced `place LIKE 'WEB%'` replaces the basic one."""
    return filter_table(
        load(spark, tables, "visits"),
        ["visit_id", "place", "channel"],
        basic="channel = 'store'",
        advanced="place LIKE 'WEB%'",
    )


ADVANCED_FILTER_OVERRIDE_SQL = (
    "SELECT visit_id, place, channel FROM visits WHERE place LIKE 'WEB%'"
)


def sort_visits_multi_key(spark: SparkSession, tables: str) -> DataFrame:
    """All visits sorted by place, spend text and visit number, NULLs first."""
    return filter_table(
        load(spark, tables, "visits"),
        ["visit_id", "place", "spend"],
        order_by=["place", "spend", "visit_id"],
    )


SORT_VISITS_MULTI_KEY_SQL = (
    "SELECT visit_id, place, spend FROM visits "
    "ORDER BY place NULLS FIRST, spend NULLS FIRST, visit_id"
)


def filter_select_sort_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Phone visits' number, place and spend, sorted by place and visit number.

    The result is sorted once, written to a new folder and previewed, as the
    filter job does; all its rows are returned.
    """
    visits = load(spark, tables, "visits")
    phone = filter_table(visits, ["visit_id", "place", "spend"], basic="channel = 'phone'", order_by=["place", "visit_id"])
    phone = save_as_csv(phone, work_folder(spark, "filter_select_sort_visits"))
    preview(phone, PREVIEW_ROWS).collect()
    return phone


FILTER_SELECT_SORT_VISITS_SQL = (
    "SELECT visit_id, place, spend FROM visits WHERE channel = 'phone' "
    "ORDER BY place NULLS FIRST, visit_id"
)


def preview_top_spend(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 visits with the highest spend read as a number, in that order."""
    visits = load(spark, tables, "visits")
    amount = to_number(F.col("spend"))
    ordered = visits.orderBy(
        amount.desc_nulls_last(), F.col("visit_id").asc(), F.col("received_at").asc(), F.col("spend").asc()
    )
    return preview(ordered.select("visit_id", "spend", "received_at"), 20)


PREVIEW_TOP_SPEND_SQL = (
    "SELECT visit_id, spend, received_at FROM visits ORDER BY "
    + SPEND_NUMBER_SQL.format(c="spend")
    + " DESC NULLS LAST, visit_id NULLS FIRST, received_at NULLS FIRST, spend NULLS FIRST LIMIT 20"
)


def preview_any_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Up to 20 contact rows, in no particular order."""
    return preview(load(spark, tables, "contacts"), 20)
