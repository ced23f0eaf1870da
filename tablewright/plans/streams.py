"""Streaming queries over visits, contacts, leads, places and uploads.

Each query runs its stream twice from the same checkpoint, as a job that is
stopped and started again would, and returns what the sink holds after the
whole input has streamed. The second run finds nothing new, so the result
also shows that a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.tables import load, work_folder
from tablewright.sources.keyed_table import read_keyed
from tablewright.sources.uploads import parse_visit_lines
from tablewright.streaming import jobs


def _path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def _twice(run) -> None:
    run()
    run()


def _read_batches(spark: SparkSession, folder: str, columns: list[str], schema_of: DataFrame) -> DataFrame:
    try:
        return spark.read.parquet(folder).select(*columns)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema_of.select(*columns).schema)


def stream_filter_visits_to_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Streamed online visits appended to a folder."""
    base = work_folder(spark, "stream_filter_visits")
    visits = _path(tables, "visits")
    _twice(lambda: jobs.filter_stream(
        jobs.table_stream(spark, visits), F.col("channel") == "online", f"{base}/out", f"{base}/checkpoint"
    ))
    return spark.read.parquet(f"{base}/out")


STREAM_FILTER_VISITS_TO_FOLDER_SQL = "SELECT * FROM visits WHERE channel = 'online'"


def stream_join_visits_places(spark: SparkSession, tables: str) -> DataFrame:
    """Streamed visits enriched with the name and category of their place."""
    base = work_folder(spark, "stream_join_visits_places")
    places = load(spark, tables, "places").select("place", "place_name", "category")
    columns = ["visit_id", "place", "place_name", "category", "received_at"]
    _twice(lambda: jobs.enrich_stream(
        jobs.table_stream(spark, _path(tables, "visits")), places, ["place"], "inner", columns,
        f"{base}/out", f"{base}/checkpoint",
    ))
    return spark.read.parquet(f"{base}/out").select(*columns)


STREAM_JOIN_VISITS_PLACES_SQL = (
    "SELECT v.visit_id, v.place, p.place_name, p.category, v.received_at "
    "FROM visits v JOIN places p ON v.place = p.place"
)


def stream_orphan_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Streamed visits whose contact number matches no contact record."""
    base = work_folder(spark, "stream_orphan_visits")
    known = load(spark, tables, "contacts").select("id").where(F.col("id").isNotNull()).distinct()
    columns = ["visit_id", "id", "received_at"]
    _twice(lambda: jobs.enrich_stream(
        jobs.table_stream(spark, _path(tables, "visits")), known, ["id"], "left_anti", columns,
        f"{base}/out", f"{base}/checkpoint",
    ))
    return spark.read.parquet(f"{base}/out").select(*columns)


STREAM_ORPHAN_VISITS_SQL = (
    "SELECT visit_id, id, received_at FROM visits v "
    "WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.id = v.id)"
)


def stream_union_contact_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts and leads streams merged by position into one stream."""
    base = work_folder(spark, "stream_union_contact_sources")
    _twice(lambda: jobs.union_streams(
        jobs.table_stream(spark, _path(tables, "contacts")),
        jobs.table_stream(spark, _path(tables, "leads")),
        ["id", "full_name", "city", "age"],
        ["lead_ref", "name", "town", "age_years"],
        f"{base}/out", f"{base}/checkpoint",
    ))
    return spark.read.parquet(f"{base}/out")


STREAM_UNION_CONTACT_SOURCES_SQL = (
    "SELECT id AS t1_id, full_name AS t1_full_name, city AS t1_city, age AS t1_age FROM contacts "
    "UNION ALL SELECT lead_ref, name, town, age_years FROM leads"
)


def stream_distinct_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct visit row emitted once from a stream of visits."""
    base = work_folder(spark, "stream_distinct_visits")
    _twice(lambda: jobs.distinct_stream(
        jobs.table_stream(spark, _path(tables, "visits")), f"{base}/out", f"{base}/checkpoint"
    ))
    return spark.read.parquet(f"{base}/out")


STREAM_DISTINCT_VISITS_SQL = "SELECT DISTINCT * FROM visits"


def stream_keyed_dedupe_visits(spark: SparkSession, tables: str) -> DataFrame:
    """The first-received record of every visit number, kept in a keyed table."""
    base = work_folder(spark, "stream_keyed_dedupe_visits")
    visits = load(spark, tables, "visits")
    _twice(lambda: jobs.keep_first_per_key(
        jobs.table_stream(spark, _path(tables, "visits")), "visit_id", ["received_at"],
        f"{base}/table", f"{base}/checkpoint",
    ))
    table = read_keyed(spark, f"{base}/table")
    if table is None:
        return spark.createDataFrame([], visits.schema)
    return table.select(*visits.columns)


STREAM_KEYED_DEDUPE_VISITS_SQL = (
    "SELECT visit_id, id, place, spend, currency, visited_at, received_at, channel FROM visits "
    "QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at, id NULLS FIRST, "
    "place NULLS FIRST, spend NULLS FIRST, currency NULLS FIRST, visited_at NULLS FIRST, "
    "channel NULLS FIRST) = 1"
)


def stream_dedupe_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Running counts of total, distinct and repeated visit numbers."""
    base = work_folder(spark, "stream_dedupe_summary")
    _twice(lambda: jobs.running_key_counts(
        jobs.table_stream(spark, _path(tables, "visits")), "visit_id", f"{base}/state", f"{base}/checkpoint"
    ))
    return jobs.read_key_counts(spark, f"{base}/state")


STREAM_DEDUPE_SUMMARY_SQL = (
    "SELECT count(*) AS total_rows, count(DISTINCT visit_id) AS deduped_rows, "
    "count(*) - count(DISTINCT visit_id) AS dropped_rows FROM visits"
)


def stream_sequence_labels_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Streamed visits labelled 'VS' and ten digits, gap-free, in arrival order."""
    base = work_folder(spark, "stream_sequence_labels")
    visits = load(spark, tables, "visits").select("visit_id", "received_at")
    _twice(lambda: jobs.label_stream(
        jobs.table_stream(spark, _path(tables, "visits")).select("visit_id", "received_at"),
        ["received_at", "visit_id"], "VS", 10, "label", f"{base}/out", f"{base}/checkpoint",
    ))
    return _read_batches(spark, f"{base}/out", ["visit_id", "received_at", "label"],
                         visits.withColumn("label", F.lit("")))


STREAM_SEQUENCE_LABELS_VISITS_SQL = (
    "SELECT visit_id, received_at, printf('VS%010d', row_number() OVER (ORDER BY received_at, visit_id)) "
    "AS label FROM visits"
)


def stream_upload_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Visit files typed as their registrations and lines arrive; good rows and quarantine together."""
    base = work_folder(spark, "stream_upload_quarantine")
    _twice(lambda: jobs.typed_upload_stream(
        jobs.table_stream(spark, _path(tables, "uploads")), jobs.table_stream(spark, _path(tables, "upload_lines")),
        f"{base}/good", f"{base}/quarantine", f"{base}/state", f"{base}/checkpoint",
    ))
    columns = ["upload_id", "line_no", "status", "visit_id", "id", "place", "spend", "currency",
               "visited_at", "channel"]
    shape = parse_visit_lines(load(spark, tables, "uploads"), load(spark, tables, "upload_lines"))
    good = _read_batches(spark, f"{base}/good", columns, shape)
    bad = _read_batches(spark, f"{base}/quarantine", columns, shape)
    return good.unionByName(bad)
