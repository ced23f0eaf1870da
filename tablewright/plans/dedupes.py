"""De-duplication queries: distinct rows, survivors, dropped copies, counts.

All of them are aggregates at heart (see `tablewright.operators.dedupe`), so
a contact number or a row repeated across a third of the table is reduced on
the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.dedupe import (
    approx_dedupe_summary,
    approx_distinct,
    dedupe_summary,
    deduplicate,
    dropped_duplicates,
)
from tablewright.operators.filtering import project
from tablewright.plans.jobs import dedupe_job
from tablewright.plans.tables import load, work_folder

VISIT_COLUMNS = "visit_id, id, place, spend, currency, visited_at, received_at, channel"


def distinct_contact_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct (city, country) pair of contacts once; text compared exactly."""
    return deduplicate(project(load(spark, tables, "contacts"), ["city", "country"]))


DISTINCT_CONTACT_CITIES_SQL = "SELECT DISTINCT city, country FROM contacts"


def earliest_visit_per_contact_place(spark: SparkSession, tables: str) -> DataFrame:
    """The earliest visit of each (contact, place); an unknown visit time counts as latest."""
    visits = load(spark, tables, "visits")
    order = [
        F.col("visited_at").isNull(),
        F.col("visited_at"),
        F.col("received_at"),
        F.col("visit_id"),
        F.col("spend"),
        F.col("currency"),
        F.col("channel"),
    ]
    return deduplicate(visits, ["id", "place"], order)


EARLIEST_VISIT_PER_CONTACT_PLACE_SQL = (
    f"SELECT {VISIT_COLUMNS} FROM visits QUALIFY row_number() OVER (PARTITION BY id, place "
    "ORDER BY visited_at NULLS LAST, received_at, visit_id, spend NULLS FIRST, "
    "currency NULLS FIRST, channel NULLS FIRST) = 1"
)


def dedupe_summary_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Input, kept and dropped row counts of contacts de-duplicated by number."""
    return dedupe_summary(load(spark, tables, "contacts"), ["id"])


DEDUPE_SUMMARY_COUNTS_SQL = (
    "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS deduped_rows, "
    "CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS dropped_rows "
    "FROM (SELECT count(*) AS n FROM contacts GROUP BY id)"
)


def dropped_duplicate_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Every whole-row copy of a visit beyond its first occurrence."""
    return dropped_duplicates(load(spark, tables, "visits"))


DROPPED_DUPLICATE_VISITS_SQL = (
    "SELECT * FROM visits EXCEPT ALL SELECT DISTINCT * FROM visits"
)


def dropped_visit_resends(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of a visit number other than its first-received one."""
    return dropped_duplicates(load(spark, tables, "visits"), ["visit_id"], ["received_at"])


DROPPED_VISIT_RESENDS_SQL = (
    f"SELECT {VISIT_COLUMNS} FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id "
    "ORDER BY received_at, id NULLS FIRST, place NULLS FIRST, spend NULLS FIRST, "
    "currency NULLS FIRST, visited_at NULLS FIRST, channel NULLS FIRST) > 1"
)


def dropped_lineitem_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated (order, line number) pairs of lineitem beyond the first of each."""
    pairs = project(load(spark, tables, "lineitem"), ["l_orderkey", "l_linenumber"])
    return dropped_duplicates(pairs)


DROPPED_LINEITEM_COPIES_SQL = (
    "SELECT l_orderkey, l_linenumber FROM lineitem EXCEPT ALL "
    "SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem"
)


def dedupe_documents_text_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every document tagged kept (lowest number of its exact text) or dropped.

    Runs the de-duplication job, which writes kept and dropped documents to
    two new folders and counts them. Survivors are found per text by their
    document number, so only one shuffle carries the text.
    """
    documents = load(spark, tables, "documents")
    base = work_folder(spark, "dedupe_documents_text")
    report = dedupe_job(
        spark, documents, f"{base}/kept", f"{base}/dropped",
        keys=["text"], order_by=["doc_id"], row_id="doc_id",
    )
    return report.rows.select("doc_id", "outcome")


DEDUPE_DOCUMENTS_TEXT_AUDIT_SQL = (
    "SELECT doc_id, CASE WHEN row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 "
    "THEN 'kept' ELSE 'dropped' END AS outcome FROM documents"
)


def approx_distinct_contact_ids(spark: SparkSession, tables: str) -> DataFrame:
    """An estimate, within about 3%, of the distinct non-NULL contact numbers."""
    return approx_distinct(load(spark, tables, "contacts"), "id", "est_distinct_ids")


def approx_dedupe_summary_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Exact visit rows and an estimate of distinct visit numbers, in one pass."""
    return approx_dedupe_summary(load(spark, tables, "visits"), "visit_id")

