"""tablewright: table preparation on Spark.

Composable DataFrame operators to read and write CSV, select, filter and
sort rows, join and stack tables, remove duplicates with an exact account of
what was dropped, and give rows gap-free, prefixed sequence labels without
sending the data through a single task.
"""

from tablewright.operators.combine import join_tables, union_tables
from tablewright.operators.dedupe import (
    approx_dedupe_summary,
    approx_distinct,
    dedupe_audit,
    dedupe_summary,
    dedupe_with_audit,
    deduplicate,
    dropped_duplicates,
    missing_by_id,
)
from tablewright.operators.filtering import filter_table, preview, project
from tablewright.operators.matching import linked_records, shared_identity
from tablewright.operators.sequence import add_row_number, add_sequence
from tablewright.sources.csv import read_csv, write_csv

__all__ = [
    "add_row_number",
    "add_sequence",
    "approx_dedupe_summary",
    "approx_distinct",
    "dedupe_audit",
    "dedupe_summary",
    "dedupe_with_audit",
    "deduplicate",
    "dropped_duplicates",
    "filter_table",
    "join_tables",
    "linked_records",
    "missing_by_id",
    "preview",
    "project",
    "read_csv",
    "shared_identity",
    "union_tables",
    "write_csv",
]
