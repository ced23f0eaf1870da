"""The five table-preparation jobs: de-duplicate, join, filter, union, label.

Each job takes its inputs (a path to CSV with a header, or a DataFrame), its
parameters and its output folders, writes its results as CSV, replacing the
folders, and returns what a caller shows: a 20-row preview or row counts.
CSV options default to Spark's; note that under them a one-column row
holding NULL is written as an empty line, which readers skip, so pass the
lossless options from `tablewright.sources.csv` where that matters.
Results are computed once per job: they are saved in the session's checkpoint
folder, then written, previewed, counted and returned from there.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.operators.combine import join_tables, union_tables
from tablewright.operators.dedupe import (
    DROPPED,
    KEPT,
    dedupe_audit,
    deduplicate,
    missing_by_id,
)
from tablewright.operators.filtering import filter_table, preview
from tablewright.operators.sequence import add_sequence
from tablewright.plans.tables import cut_lineage
from tablewright.sources.csv import FREE_TEXT_READ, FREE_TEXT_WRITE, read_csv, write_csv

PREVIEW_ROWS = 20


def save_as_csv(result: DataFrame, path: str, single_file: bool = False, **options: str) -> DataFrame:
    """Compute `result` once, write it as CSV and return the computed rows."""
    saved = cut_lineage(result)
    write_csv(saved, path, single_file=single_file, **options)
    return saved


def as_table(spark: SparkSession, source: str | DataFrame, **options: str) -> DataFrame:
    """A DataFrame as given, or the CSV-with-header folder or file at a path."""
    if isinstance(source, DataFrame):
        return source
    return read_csv(spark, source, **options)


@dataclass
class DedupeReport:
    """What a de-duplication job reports: counts, kept and dropped rows."""

    total_rows: int
    deduped_rows: int
    dropped_rows: int
    kept: DataFrame
    dropped: DataFrame
    tagged: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """Kept and dropped rows together, tagged in an `outcome` column."""
        if self.tagged is not None:
            return self.tagged
        return self.kept.withColumn("outcome", F.lit(KEPT)).unionByName(
            self.dropped.withColumn("outcome", F.lit(DROPPED))
        )


def dedupe_job(
    spark: SparkSession,
    source: str | DataFrame,
    kept_path: str,
    dropped_path: str,
    keys: str | Sequence[str] | None = None,
    order_by: str | Column | Iterable[str | Column] | None = None,
    id_cols: str | Sequence[str] | None = None,
    row_id: str | None = None,
    read_options: dict | None = None,
    write_options: dict | None = None,
) -> DedupeReport:
    """De-duplicate a table, write kept and dropped rows, and count them.

    By default the dropped rows are exactly the removed copies, so total =
    kept + dropped. With `id_cols`, the dropped report is instead every input
    row whose identity is absent from the kept rows (an audit by identity
    alone); total then need not equal kept + dropped.
    The returned `rows` hold every reported row with an `outcome` column.
    """
    read_options = FREE_TEXT_READ if read_options is None else read_options
    write_options = FREE_TEXT_WRITE if write_options is None else write_options
    df = as_table(spark, source, **read_options)
    data = [col(c) for c in df.columns]
    if id_cols is None:
        tagged = dedupe_audit(df, keys, order_by, row_id=row_id)
        tagged = cut_lineage(tagged)
        kept = tagged.where(F.col("outcome") == KEPT).select(*data)
        dropped = tagged.where(F.col("outcome") == DROPPED).select(*data)
        write_csv(kept, kept_path, **write_options)
        write_csv(dropped, dropped_path, **write_options)
        counts = {r["outcome"]: r["count"] for r in tagged.groupBy("outcome").count().collect()}
        kept_n, dropped_n = counts.get(KEPT, 0), counts.get(DROPPED, 0)
        return DedupeReport(kept_n + dropped_n, kept_n, dropped_n, kept, dropped, tagged)
    kept = save_as_csv(deduplicate(df, keys, order_by), kept_path, **write_options)
    reported = save_as_csv(missing_by_id(df, kept, id_cols), dropped_path, **write_options)
    return DedupeReport(df.count(), kept.count(), reported.count(), kept, reported)


def join_job(
    spark: SparkSession,
    left: str | DataFrame,
    right: str | DataFrame,
    on: str | Column,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    how: str,
    output_path: str,
    write_options: dict | None = None,
    read_options: dict | None = None,
) -> DataFrame:
    """Join two tables, write the result, and return a 20-row preview of it."""
    read = read_options or {}
    result = join_tables(
        as_table(spark, left, **read), as_table(spark, right, **read), on, left_columns, right_columns, how
    )
    return preview(save_as_csv(result, output_path, **(write_options or {})), PREVIEW_ROWS)


def filter_job(
    spark: SparkSession,
    source: str | DataFrame,
    output_path: str,
    columns: Sequence[str] | None = None,
    basic: str | Column | None = None,
    advanced: str | Column | None = None,
    order_by: str | Column | Iterable[str | Column] | None = None,
    write_options: dict | None = None,
    read_options: dict | None = None,
) -> DataFrame:
    """Select, filter and sort a table, write it, and return its first 20 rows."""
    result = filter_table(as_table(spark, source, **(read_options or {})), columns, basic, advanced, order_by)
    return preview(save_as_csv(result, output_path, **(write_options or {})), PREVIEW_ROWS)


def union_job(
    spark: SparkSession,
    left: str | DataFrame,
    right: str | DataFrame,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    output_path: str,
    single_file: bool = True,
    write_options: dict | None = None,
    read_options: dict | None = None,
) -> DataFrame:
    """Stack two tables by position, write one part file, return a preview."""
    read = read_options or {}
    result = union_tables(as_table(spark, left, **read), as_table(spark, right, **read), left_columns, right_columns)
    return preview(save_as_csv(result, output_path, single_file, **(write_options or {})), PREVIEW_ROWS)


def sequence_job(
    spark: SparkSession,
    source: str | DataFrame,
    output_path: str,
    digits: int,
    prefix: str,
    order_by: str | Column | Iterable[str | Column] = ("id",),
    name: str = "sequence generator",
    overflow: str = "widen",
    write_options: dict | None = None,
    read_options: dict | None = None,
) -> DataFrame:
    """Append sequence labels, write the table, and return a 20-row preview."""
    result = add_sequence(as_table(spark, source, **(read_options or {})), digits, prefix, order_by, name, overflow)
    return preview(save_as_csv(result, output_path, **(write_options or {})), PREVIEW_ROWS)
