"""Upload queries: header checks, typed reads with quarantine, clean tables,
keyed merges and incremental loading of uploaded CSV files.

Uploaded files are the `uploads` and `upload_lines` tables (see
`tablewright.sources.uploads`). Jobs write good rows to a typed table, bad
lines with their file, line number and raw text to a quarantine table, and
list the files skipped for a failed header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import short_key, strip_one_cr
from tablewright.operators.dedupe import deduplicate
from tablewright.operators.sequence import add_row_number
from tablewright.plans.tables import cut_lineage, load, work_folder
from tablewright.sources.keyed_table import merge_by_key, read_keyed
from tablewright.sources.uploads import (
    CONTACT_HEADER,
    header_check,
    parse_contact_records,
    parse_visit_lines,
    parse_with_default_reader,
    skipped_files,
)

VISIT_FIELDS = ["visit_id", "id", "place", "spend", "currency", "visited_at", "channel"]
QUARANTINE_COLUMNS = ["upload_id", "line_no", "raw"]


def _uploads(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables, "uploads"), load(spark, tables, "upload_lines")


@dataclass
class UploadRead:
    """Where a typed read of uploads put its outputs."""

    good_path: str
    quarantine_path: str
    skipped_path: str

    def judged(self, spark: SparkSession, fields: list[str], types: dict[str, str]) -> DataFrame:
        """Every judged line read back from the written tables: upload_id,
        line_no, status, then `fields` (NULL on bad lines)."""
        good = spark.read.parquet(self.good_path).select(
            "upload_id", "line_no", F.lit("ok").alias("status"), *fields
        )
        bad = spark.read.parquet(self.quarantine_path)
        if "text_line_no" in bad.columns:
            bad = bad.where(F.col("text_line_no") == F.col("line_no"))
        bad = bad.select(
            "upload_id", "line_no", F.lit("bad").alias("status"),
            *[F.lit(None).cast(types[f]).alias(f) for f in fields],
        )
        return good.unionByName(bad)


def typed_upload_job(
    parsed: DataFrame,
    skipped: DataFrame,
    good_path: str,
    quarantine_path: str,
    skipped_path: str,
    good_columns: list[str],
) -> UploadRead:
    """Write good rows, quarantined lines and skipped files, each replacing its folder.

    The parsed lines are persisted for the job so that the good and bad rows
    come from one parse. Where bad records can span lines, the quarantine has
    every line of them, numbered by `text_line_no`.
    """
    bad_columns = [*QUARANTINE_COLUMNS, *(c for c in parsed.columns if c == "text_line_no")]
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where(F.col("status") == "ok").select(*good_columns).write.mode("overwrite").parquet(good_path)
        parsed.where(F.col("status") == "bad").select(*bad_columns).write.mode("overwrite").parquet(
            quarantine_path
        )
        skipped.write.mode("overwrite").parquet(skipped_path)
    finally:
        parsed.unpersist()
    return UploadRead(good_path, quarantine_path, skipped_path)


def upload_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each upload starts with the header line its kind requires."""
    return header_check(*_uploads(spark, tables))


UPLOAD_HEADER_CHECK_SQL = (
    "SELECT u.upload_id, u.kind, coalesce(list_transform(string_split(regexp_replace(l.line, '\\r$', ''), ','), "
    "lambda x: translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) = "
    "CASE u.kind WHEN 'contacts' THEN ['id', 'full_name', 'city', 'age', 'email', 'phone', 'country', "
    "'signup_date', 'notes'] WHEN 'visits' THEN ['visit_id', 'id', 'place', 'spend', 'currency', "
    "'visited_at', 'channel'] END, false) AS header_ok "
    "FROM uploads u LEFT JOIN upload_lines l ON l.upload_id = u.upload_id AND l.line_no = 1"
)


def csv_parse_upload_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every uploaded file read as CSV with its own header, by default reader rules.

    Long format: one row per (file, line, column) with the header's name.
    """
    return parse_with_default_reader(*_uploads(spark, tables))


def typed_read_visit_uploads_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Visit files with an ok header, typed line by line; bad lines quarantined.

    Runs the typed-read job (typed table, quarantine, skipped files in new
    folders) and returns every judged line with its status and typed fields.
    """
    uploads, lines = _uploads(spark, tables)
    parsed = parse_visit_lines(uploads, lines)
    base = work_folder(spark, "typed_read_visit_uploads")
    written = typed_upload_job(
        parsed, skipped_files(uploads, lines, "visits"),
        f"{base}/typed", f"{base}/quarantine", f"{base}/skipped",
        ["upload_id", "line_no", *VISIT_FIELDS],
    )
    types = {f.name: f.dataType.simpleString() for f in parsed.schema.fields}
    return written.judged(spark, VISIT_FIELDS, types)


def read_contact_uploads_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Contact files with an ok header, records stitched over lines, as text.

    Runs the read job (text table, quarantine, skipped files in new folders)
    and returns every record with its status and nine text fields, read
    back from the written tables.
    """
    uploads, lines = _uploads(spark, tables)
    parsed = parse_contact_records(uploads, lines)
    base = work_folder(spark, "read_contact_uploads")
    written = typed_upload_job(
        parsed, skipped_files(uploads, lines, "contacts"),
        f"{base}/records", f"{base}/quarantine", f"{base}/skipped",
        ["upload_id", "line_no", *CONTACT_HEADER],
    )
    return written.judged(spark, CONTACT_HEADER, {f: "string" for f in CONTACT_HEADER})


def clean_visits(parsed: DataFrame) -> DataFrame:
    """The 'ok' visit rows with each distinct combination of fields once."""
    return deduplicate(parsed.where(F.col("status") == "ok").select(*VISIT_FIELDS))


def upload_visits_clean_table(spark: SparkSession, tables: str) -> DataFrame:
    """One clean typed visit table from all visit uploads, repeated records loaded once.

    Bad lines go to a quarantine table; the clean table replaces its folder.
    """
    uploads, lines = _uploads(spark, tables)
    parsed = parse_visit_lines(uploads, lines).persist(StorageLevel.MEMORY_AND_DISK)
    base = work_folder(spark, "upload_visits_clean")
    try:
        parsed.where(F.col("status") == "bad").select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
            f"{base}/quarantine"
        )
        clean_visits(parsed).write.mode("overwrite").parquet(f"{base}/clean")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{base}/clean")


def visit_uploads_upsert_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Typed visit uploads merged into a table keyed by visit number.

    Uploads are merged in ascending (uploaded_at, upload_id); a later upload
    replaces the stored record of a visit number, and within a file the later
    line wins. The merge keeps, per visit number, the row with the largest
    (uploaded_at, upload_id, line_no), so merging everything at once gives the
    same table as merging upload by upload, and rerunning changes nothing.
    """
    uploads, lines = _uploads(spark, tables)
    ok = parse_visit_lines(uploads, lines).where(F.col("status") == "ok").drop("status", "raw")
    stamped = ok.join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    table = work_folder(spark, "visit_upsert")
    order = ["uploaded_at", "upload_id", "line_no"]
    merge_by_key(spark, stamped, table, "visit_id", order, keep="largest")
    return read_keyed(spark, table).select(
        "visit_id", "upload_id", "line_no", "id", "place", "spend", "currency", "visited_at", "channel"
    )


def ingest_visit_uploads(
    spark: SparkSession,
    uploads: DataFrame,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    progress_path: str,
    lines_per_batch: int = 5_000_000,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> int:
    """Load visit uploads into a typed table a batch of files at a time.

    Visit uploads that no earlier run planned are taken in ascending upload_id
    into batches of about `lines_per_batch` lines (from their average), or of
    exactly `files_per_batch` files. Which uploads form a batch is recorded
    under `progress_path` before any of its data is written. Each batch
    writes its good rows and quarantined lines into partitions named after its
    number, replacing them, and is then recorded as done. A run stopped at any
    point resumes with exactly the batches that were planned and not done, so no
    upload is lost or loaded twice. Uploads registered later, even with smaller
    ids, form new batches. Returns the number of batches loaded.
    """
    visits = uploads.where(F.col("kind") == "visits").select("upload_id")
    planned = _recorded(spark, f"{progress_path}/planned", "upload_id long, batch long")
    new = visits.join(planned, "upload_id", "left_anti").distinct()
    count = new.count()
    if count:
        if files_per_batch is None:
            per_file = lines.join(new, "upload_id", "left_semi").count() / count
            files_per_batch = max(1, int(lines_per_batch // max(per_file, 1.0)))
        first = (planned.agg(F.max("batch")).first()[0] or 0) + 1
        batch = (F.floor((F.col("n") - 1) / files_per_batch) + first).cast("long").alias("batch")
        plan = add_row_number(new, ["upload_id"], "n").select("upload_id", batch)
        plan.write.mode("overwrite").parquet(f"{progress_path}/planned/first={first}")
        planned = _recorded(spark, f"{progress_path}/planned", "upload_id long, batch long")
    done = _recorded(spark, f"{progress_path}/done", "batch long")
    waiting = planned.join(done, "batch", "left_anti").select("batch").distinct().orderBy("batch").collect()
    for (number,) in waiting[:max_batches]:
        ids = planned.where(F.col("batch") == number).select("upload_id")
        parsed = parse_visit_lines(
            uploads.join(ids, "upload_id", "left_semi"), lines.join(ids, "upload_id", "left_semi")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed.where(F.col("status") == "ok").select("upload_id", "line_no", *VISIT_FIELDS).write.mode(
                "overwrite"
            ).parquet(f"{table_path}/batch={number}")
            parsed.where(F.col("status") == "bad").select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch={number}"
            )
        finally:
            parsed.unpersist()
        _record_done(spark, progress_path, number)
    return len(waiting[:max_batches])


def _recorded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The progress rows under `path`; none if nothing was recorded yet."""
    try:
        return spark.read.parquet(path).select(*[c.split()[0] for c in schema.split(", ")])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _record_done(spark: SparkSession, progress_path: str, number: int) -> None:
    spark.createDataFrame([(number,)], "batch long").write.mode("overwrite").parquet(f"{progress_path}/done/number={number}")


def incremental_upload_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Visit uploads loaded incrementally, with a stop after the first batch.

    Batches hold about a quarter of the lines each. The first run is stopped
    after one batch; the second resumes from the recorded progress and loads
    the rest. The typed table holds each good line of every visit upload
    exactly once.
    """
    uploads, lines = _uploads(spark, tables)
    base = work_folder(spark, "incremental_upload_ingest")
    paths = (f"{base}/typed", f"{base}/quarantine", f"{base}/progress")
    per_batch = max(1, lines.count() // 4)
    ingest_visit_uploads(spark, uploads, lines, *paths, lines_per_batch=per_batch, max_batches=1)
    ingest_visit_uploads(spark, uploads, lines, *paths, lines_per_batch=per_batch)
    try:
        return spark.read.parquet(paths[0]).select("upload_id", "line_no", *VISIT_FIELDS)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        schema = parse_visit_lines(uploads, lines).select("upload_id", "line_no", *VISIT_FIELDS).schema
        return spark.createDataFrame([], schema)


def upload_quality(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per upload: upload_id, kind, header_ok, total_lines,
    ok_records and bad_records.

    Records are judged by the typed visit rules or the contact text rules,
    according to the file's kind; a file skipped for its header has 0 of
    both. Per-file counts come from aggregates, partially on the map side.
    """
    contacts = parse_contact_records(uploads, lines).where(F.col("text_line_no") == F.col("line_no"))
    judged = (
        parse_visit_lines(uploads, lines)
        .select("upload_id", "status")
        .unionByName(contacts.select("upload_id", "status"))
        .groupBy("upload_id")
        .agg(
            F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("ok_records"),
            F.count(F.when(F.col("status") == "bad", F.lit(1))).alias("bad_records"),
        )
    )
    sizes = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("total_lines"))
    return (
        header_check(uploads, lines)
        .join(sizes, "upload_id", "left")
        .join(judged, "upload_id", "left")
        .select(
            "upload_id",
            "kind",
            "header_ok",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_lines", "ok_records", "bad_records")],
        )
    )


def upload_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per uploaded file: header check, physical lines, good and bad records."""
    return upload_quality(*_uploads(spark, tables))


def repeated_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of uploads of one kind that hold the same lines, the later one first.

    Headers, empty lines and a final carriage return don't count, nor do repeats
    within a file. Lines are first grouped by the set of uploads that hold them, so
    files sent again as a whole give one group and not a pair for each line.
    """
    text = strip_one_cr(F.col("line"))
    kinds = uploads.select(F.col("upload_id").alias("of"), "kind", F.struct("uploaded_at", "upload_id").alias("sent"))
    held = lines.where("line_no > 1").select("upload_id", short_key(text).alias("line")).where("line <> ''").distinct()
    held = held.join(kinds, F.col("upload_id") == F.col("of")).select("kind", "line", "sent")
    holders = held.groupBy("kind", "line").agg(F.array_sort(F.collect_set("sent")).alias("held_by"))
    sets = cut_lineage(holders.groupBy("held_by").agg(F.count(F.lit(1)).alias("n")))
    sizes = sets.select(F.explode("held_by").alias("u"), "n").groupBy("u.upload_id").agg(F.sum("n").alias("lines"))
    pairs = sets.where("size(held_by) > 1").select(F.explode("held_by").alias("later"), "held_by", "n")
    pairs = pairs.select("later", F.explode("held_by").alias("earlier"), "n").where("earlier < later")
    shared = pairs.groupBy("later.upload_id", F.col("earlier.upload_id").alias("earlier_upload_id")).agg(F.sum("n").alias("shared_lines"))
    earlier = sizes.select(F.col("upload_id").alias("earlier_upload_id"), F.col("lines").alias("earlier_lines"))
    return shared.join(sizes, "upload_id").join(earlier, "earlier_upload_id").select(
        "upload_id", "earlier_upload_id", "lines", "earlier_lines", "shared_lines"
    )


def upload_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Uploads that repeat lines of earlier ones, before the same records are loaded twice."""
    return repeated_lines(*_uploads(spark, tables))


UPLOAD_OVERLAPS_SQL = """
WITH held AS (
    SELECT DISTINCT upload_id, kind, uploaded_at, regexp_replace(line, '\r$', '') AS line
    FROM uploads JOIN upload_lines USING (upload_id) WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''
), sizes AS (SELECT upload_id, count(*) AS lines FROM held GROUP BY ALL)
SELECT a.upload_id, b.upload_id AS earlier_upload_id, any_value(s.lines) AS lines, any_value(e.lines) AS earlier_lines,
    count(*) AS shared_lines
FROM held a JOIN held b ON a.kind = b.kind AND a.line = b.line AND (b.uploaded_at, b.upload_id) < (a.uploaded_at, a.upload_id)
JOIN sizes s ON s.upload_id = a.upload_id JOIN sizes e ON e.upload_id = b.upload_id GROUP BY a.upload_id, b.upload_id
"""
