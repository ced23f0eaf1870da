"""CSV sink queries: write a table as CSV, then read the folder back.

Each run writes into a new folder under the session's checkpoint folder and
returns the rows as read back, so the result shows exactly what the files
hold. Spark's default writer trims leading and trailing white space and its
default reader turns empty fields into NULL; the free-text options keep both
and let quoted values span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.filtering import filter_table, project
from tablewright.plans.tables import load, work_folder
from tablewright.sources.csv import LOSSLESS_READ, LOSSLESS_WRITE, read_csv, write_csv

CONTACT_TEXT_COLUMNS = ["id", "full_name", "city", "age", "email", "phone", "country", "signup_date"]


def csv_write_read_back(spark: SparkSession, tables: str) -> DataFrame:
    """Contact columns written as CSV under default options and read back as text."""
    folder = work_folder(spark, "csv_write_read_back")
    write_csv(project(load(spark, tables, "contacts"), CONTACT_TEXT_COLUMNS), folder)
    return read_csv(spark, folder)


def _trimmed(c: str) -> str:
    return f"NULLIF(trim({c}), '') AS {c}"


CSV_WRITE_READ_BACK_SQL = (
    "SELECT " + ", ".join(_trimmed(c) for c in CONTACT_TEXT_COLUMNS) + " FROM contacts"
)


def csv_free_text_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Contact ids and free-text notes through CSV and back, character for character."""
    folder = work_folder(spark, "csv_free_text_roundtrip")
    write_csv(project(load(spark, tables, "contacts"), ["id", "notes"]), folder, **LOSSLESS_WRITE)
    return read_csv(spark, folder, **LOSSLESS_READ)


CSV_FREE_TEXT_ROUNDTRIP_SQL = "SELECT id, notes FROM contacts"


def csv_single_file_write(spark: SparkSession, tables: str) -> DataFrame:
    """Visit columns written as exactly one CSV part file and read back as text."""
    folder = work_folder(spark, "csv_single_file_write")
    write_csv(project(load(spark, tables, "visits"), ["visit_id", "place", "spend"]), folder, single_file=True)
    back = read_csv(spark, folder)
    files = back.inputFiles()
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {folder}, found {len(files)}")
    return back


CSV_SINGLE_FILE_WRITE_SQL = (
    "SELECT CAST(visit_id AS VARCHAR) AS visit_id, NULLIF(trim(place), '') AS place, "
    "NULLIF(trim(spend), '') AS spend FROM visits"
)


def csv_overwrite_headerless(spark: SparkSession, tables: str) -> DataFrame:
    """Two headerless writes to one folder, the second replacing the first.

    All visits are written first, then only phone visits, to the same fixed
    folder, as a job that writes each result there does; reading back shows
    only the second.
    """
    folder = work_folder(spark, "csv_overwrite_headerless")
    visits = load(spark, tables, "visits")
    write_csv(project(visits, ["visit_id", "place"]), folder, header=False)
    phone = filter_table(visits, ["visit_id", "place"], basic="channel = 'phone'")
    write_csv(phone, folder, header=False)
    return read_csv(spark, folder, schema="_c0 string, _c1 string", header=False)


CSV_OVERWRITE_HEADERLESS_SQL = (
    "SELECT CAST(visit_id AS VARCHAR) AS _c0, NULLIF(trim(place), '') AS _c1 "
    "FROM visits WHERE channel = 'phone'"
)
