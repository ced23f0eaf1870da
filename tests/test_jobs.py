"""The five jobs write their folders, report their counts, and rerun cleanly.

The people file is invented for the tests (repeated rows, a NULL identity).
"""

from __future__ import annotations

import collections
import os

from tablewright.plans.jobs import dedupe_job, filter_job, join_job, sequence_job, union_job
from tablewright.sources.csv import LOSSLESS_READ, read_csv

PEOPLE = """ID,name,city,age
1,Ada,Oslo,36
2,Bo,Lima,9
2,Bo,Lima,9
2,Bo,Lima,9
3,Ada,Oslo,41
10,Cy,,100
,Di,Lima,28
11,Cy,,
"""


def _people(scratch: str) -> str:
    path = os.path.join(scratch, "people.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(PEOPLE)
    return path


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def parts(folder: str) -> list[str]:
    return [f for f in os.listdir(folder) if f.startswith("part-")]


def test_dedupe_job_writes_kept_and_dropped_and_reruns_the_same(spark, scratch):
    source = _people(scratch)
    kept, dropped = os.path.join(scratch, "kept"), os.path.join(scratch, "dropped")
    first = dedupe_job(spark, source, kept, dropped)
    assert (first.total_rows, first.deduped_rows, first.dropped_rows) == (8, 6, 2)
    kept_rows = bag(read_csv(spark, kept, **LOSSLESS_READ))
    dropped_rows = bag(read_csv(spark, dropped, **LOSSLESS_READ))
    assert sum(kept_rows.values()) == 6 and sum(dropped_rows.values()) == 2
    again = dedupe_job(spark, source, kept, dropped)
    assert (again.total_rows, again.deduped_rows, again.dropped_rows) == (8, 6, 2)
    assert bag(read_csv(spark, kept, **LOSSLESS_READ)) == kept_rows
    assert bag(read_csv(spark, dropped, **LOSSLESS_READ)) == dropped_rows


def test_dedupe_job_by_identity_reports_missing_ids(spark, scratch):
    source = _people(scratch)
    kept, dropped = os.path.join(scratch, "kept"), os.path.join(scratch, "dropped")
    report = dedupe_job(spark, source, kept, dropped, id_cols=["ID"])
    assert (report.total_rows, report.deduped_rows, report.dropped_rows) == (8, 6, 1)
    assert [r["name"] for r in read_csv(spark, dropped, **LOSSLESS_READ).collect()] == ["Di"]


def test_keyed_dedupe_job_keeps_one_row_per_key(spark, scratch):
    source = _people(scratch)
    kept, dropped = os.path.join(scratch, "kept"), os.path.join(scratch, "dropped")
    report = dedupe_job(spark, source, kept, dropped, keys=["name", "city"], order_by=["ID"])
    assert (report.total_rows, report.deduped_rows, report.dropped_rows) == (8, 4, 4)
    names = [r["name"] for r in read_csv(spark, kept, **LOSSLESS_READ).collect()]
    assert sorted(names) == ["Ada", "Bo", "Cy", "Di"]


def test_join_job_writes_the_join_and_previews_it(spark, scratch):
    source = _people(scratch)
    out = os.path.join(scratch, "joined")
    shown = join_job(spark, source, source, "table1.name = table2.name", ["ID"], ["city"], "inner", out)
    written = read_csv(spark, out)
    assert written.columns == ["t1_ID", "t2_city"]
    assert written.count() == 4 + 9 + 4 + 1
    assert shown.count() == min(20, written.count())


def test_filter_job_previews_the_top_of_the_sort(spark, scratch):
    source = _people(scratch)
    out = os.path.join(scratch, "filtered")
    shown = filter_job(spark, source, out, ["ID", "age"], basic="city = 'Lima'", order_by=["age"])
    assert [r["age"] for r in shown.collect()] == ["28", "9", "9", "9"]
    assert read_csv(spark, out).count() == 4


def test_union_job_writes_one_part(spark, scratch):
    source = _people(scratch)
    out = os.path.join(scratch, "stacked")
    union_job(spark, source, source, ["ID", "name"], ["ID", "city"], out)
    assert len(parts(out)) == 1
    assert read_csv(spark, out).count() == 16


def test_sequence_job_labels_and_replaces_its_folder(spark, scratch):
    source = _people(scratch)
    out = os.path.join(scratch, "labelled")
    sequence_job(spark, source, out, 3, "P", ["ID"])
    sequence_job(spark, source, out, 3, "P", ["ID"])
    labels = sorted(r["sequence generator"] for r in read_csv(spark, out).collect())
    assert labels == [f"P00{i}" for i in range(1, 9)]
