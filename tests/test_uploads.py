"""Uploaded-file parsing checked against a plain, line-by-line Python reading.

The Python reader below follows the file rules one character at a time; the
library does the same work with Spark expressions over all files at once.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from helpers import duck
from tablewright.plans import uploads as plans
from tablewright.sources.keyed_table import merge_by_key, read_keyed
from tablewright.sources.uploads import CONTACT_HEADER, VISIT_HEADER, parse_contact_records, parse_with_default_reader


def strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def ascii_lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def split_fields(text):
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def unquote(f, doubled):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1]
        if doubled:
            f = f.replace('""', '"')
    return f


def files(tables):
    con = duck(tables)
    ups = con.execute("SELECT upload_id, kind FROM uploads").fetchall()
    lines = collections.defaultdict(dict)
    for uid, no, line in con.execute("SELECT upload_id, line_no, line FROM upload_lines").fetchall():
        lines[uid][no] = line
    return ups, lines


def header_ok(kind, file_lines):
    first = file_lines.get(1)
    if first is None:
        return False
    names = [ascii_lower(x) for x in strip_cr(first).split(",")]
    return names == {"contacts": CONTACT_HEADER, "visits": VISIT_HEADER}.get(kind)


def valid_time(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def expected_visits(tables):
    ups, lines = files(tables)
    out = []
    for uid, kind in ups:
        if kind != "visits" or not header_ok(kind, lines[uid]):
            continue
        for no in sorted(lines[uid]):
            if no == 1:
                continue
            raw = strip_cr(lines[uid][no])
            if raw == "":
                continue
            f = [unquote(x, False) or None for x in split_fields(raw)]
            good = len(f) == 7 and f[0] is not None and re.fullmatch(r"[0-9]{1,18}", f[0])
            good = good and f[3] is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", f[3])
            good = good and abs(decimal.Decimal(f[3])) < 10**16 and valid_time(f[5]) is not None
            if good:
                out.append((uid, no, "ok", int(f[0]), f[1], f[2], round(float(f[3]), 2), f[4], valid_time(f[5]), f[6]))
            else:
                out.append((uid, no, "bad") + (None,) * 7)
    return collections.Counter(out)


def expected_contacts(tables):
    ups, lines = files(tables)
    out = []
    for uid, kind in ups:
        if kind != "contacts" or not header_ok(kind, lines[uid]):
            continue
        numbers = sorted(n for n in lines[uid] if n > 1)
        i = 0
        while i < len(numbers):
            start = numbers[i]
            record = strip_cr(lines[uid][start])
            i += 1
            while record.count('"') % 2 == 1 and i < len(numbers):
                record += "\n" + strip_cr(lines[uid][numbers[i]])
                i += 1
            if record == "":
                continue
            f = [unquote(x, True) for x in split_fields(record)]
            if len(f) == 9:
                out.append((uid, start, "ok") + tuple(x if x != "" else None for x in f))
            else:
                out.append((uid, start, "bad") + (None,) * 9)
    return collections.Counter(out)


def _norm(r):
    return tuple(round(float(v), 2) if isinstance(v, decimal.Decimal) else v for v in r)


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_header_check(spark, request, which):
    tables = request.getfixturevalue(which)
    ups, lines = files(tables)
    want = {(uid, kind, header_ok(kind, lines[uid])) for uid, kind in ups}
    got = {tuple(r) for r in plans.upload_header_check(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_typed_visit_read(spark, request, which):
    tables = request.getfixturevalue(which)
    got = collections.Counter(_norm(r) for r in plans.typed_read_visit_uploads_quarantine(spark, tables).collect())
    assert got == expected_visits(tables)


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_contact_records(spark, request, which):
    tables = request.getfixturevalue(which)
    got = collections.Counter(tuple(r) for r in plans.read_contact_uploads_quarantine(spark, tables).collect())
    assert got == expected_contacts(tables)


def test_quarantine_keeps_every_line_of_a_bad_record(spark, scratch):
    # Made up for the test: the quote in line 3 is never closed.
    text = [",".join(CONTACT_HEADER), "1,a,b,2,c,d,e,f,g", '2,"a,b', "3,a,b,2,c,d,e,f,g", "", "4,a"]
    lines = spark.createDataFrame([(1, n, t) for n, t in enumerate(text, 1)], "upload_id long, line_no long, line string")
    uploads = spark.createDataFrame([(1, "contacts")], "upload_id long, kind string")
    parsed = parse_contact_records(uploads, lines)
    paths = [f"{scratch}/{name}" for name in ("good", "bad", "skipped")]
    written = plans.typed_upload_job(parsed, uploads.limit(0), *paths, ["upload_id", "line_no", *CONTACT_HEADER])
    bad = spark.read.parquet(written.quarantine_path).select("line_no", "text_line_no", "raw").collect()
    assert sorted(map(tuple, bad)) == [(3, n, text[n - 1]) for n in (3, 4, 5, 6)]
    judged = written.judged(spark, CONTACT_HEADER, dict.fromkeys(CONTACT_HEADER, "string"))
    assert sorted((r.line_no, r.status) for r in judged.collect()) == [(2, "ok"), (3, "bad")]


def test_clean_table_is_distinct_ok_rows(spark, odd_tables):
    want = {r[3:] for r in expected_visits(odd_tables) if r[2] == "ok"}
    got = [_norm(r) for r in plans.upload_visits_clean_table(spark, odd_tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_upsert_keeps_latest_upload_and_is_idempotent(spark, odd_tables, scratch):

    from tablewright.sources.uploads import parse_visit_lines

    ups, lines = spark.read.parquet(f"{odd_tables}/uploads.parquet"), spark.read.parquet(
        f"{odd_tables}/upload_lines.parquet"
    )
    ok = parse_visit_lines(ups, lines).where("status = 'ok'").drop("status", "raw")
    stamped = ok.join(ups.select("upload_id", "uploaded_at"), "upload_id")
    table = os.path.join(scratch, "keyed")
    order = ["uploaded_at", "upload_id", "line_no"]
    # Merge upload by upload, in upload order, then everything once more.
    for (uid,) in stamped.select("upload_id", "uploaded_at").distinct().orderBy("uploaded_at", "upload_id").select(
        "upload_id"
    ).collect():
        merge_by_key(spark, stamped.where(F.col("upload_id") == uid), table, "visit_id", order)
    first = collections.Counter(tuple(r) for r in read_keyed(spark, table).collect())
    merge_by_key(spark, stamped, table, "visit_id", order)
    again = collections.Counter(tuple(r) for r in read_keyed(spark, table).collect())
    assert first == again
    latest = {}
    for r in stamped.collect():
        k = (r["uploaded_at"], r["upload_id"], r["line_no"])
        if r["visit_id"] not in latest or k > latest[r["visit_id"]][0]:
            latest[r["visit_id"]] = (k, r)
    assert {r[0] for r in first} == set(latest)
    assert {(r["visit_id"], r["upload_id"], r["line_no"]) for r in read_keyed(spark, table).collect()} == {
        (v, k[1], k[2]) for v, (k, _) in latest.items()
    }


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, odd_tables, scratch):
    ups = spark.read.parquet(f"{odd_tables}/uploads.parquet")
    lines = spark.read.parquet(f"{odd_tables}/upload_lines.parquet")
    paths = [os.path.join(scratch, p) for p in ("typed", "quarantine", "progress")]
    loaded = 0
    for _ in range(100):
        n = plans.ingest_visit_uploads(spark, ups, lines, *paths, files_per_batch=2, max_batches=1)
        if n == 0:
            break
        loaded += n
    assert loaded > 1
    got = collections.Counter(_norm(r) for r in spark.read.parquet(paths[0]).drop("batch").collect())
    want = collections.Counter(
        (r[0], r[1]) + r[3:] for r in expected_visits(odd_tables).elements() if r[2] == "ok"
    )
    assert got == want
    assert plans.ingest_visit_uploads(spark, ups, lines, *paths) == 0


def test_ingest_stopped_between_data_and_progress_loads_nothing_twice(spark, odd_tables, scratch, monkeypatch):
    ups = spark.read.parquet(f"{odd_tables}/uploads.parquet")
    lines = spark.read.parquet(f"{odd_tables}/upload_lines.parquet")
    paths = [os.path.join(scratch, p) for p in ("typed", "quarantine", "progress")]
    first = ups.where("kind = 'visits'").agg({"upload_id": "min"}).first()[0]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(plans, "_record_done", stop)
        with pytest.raises(KeyboardInterrupt):
            plans.ingest_visit_uploads(spark, ups.where(ups.upload_id > first), lines, *paths, files_per_batch=2)
    # The upload with the smallest number is registered only now, and batches have another size.
    plans.ingest_visit_uploads(spark, ups, lines, *paths, files_per_batch=3)
    got = collections.Counter(_norm(r) for r in spark.read.parquet(paths[0]).drop("batch").collect())
    want = collections.Counter((r[0], r[1]) + r[3:] for r in expected_visits(odd_tables).elements() if r[2] == "ok")
    assert got == want


def test_keyed_table_survives_a_stopped_merge(spark, scratch):
    table = os.path.join(scratch, "grown")

    def rows(first, last, version):
        return spark.range(first, last).selectExpr("id AS k", f"{version} AS v")

    merge_by_key(spark, rows(0, 100, 1), table, "k", ["v"])
    merge_by_key(spark, rows(50, 400, 2), table, "k", ["v"])
    want = {**{k: 1 for k in range(50)}, **{k: 2 for k in range(50, 400)}}
    assert sorted(map(tuple, read_keyed(spark, table).collect())) == sorted(want.items())

    broken = rows(0, 10, 3).withColumn("v", F.expr("CAST(IF(k = 9, raise_error('stopped'), v) AS INT)"))
    with pytest.raises(Exception, match="stopped"):
        merge_by_key(spark, broken, table, "k", ["v"])
    assert sorted(map(tuple, read_keyed(spark, table).collect())) == sorted(want.items())
    merge_by_key(spark, rows(0, 10, 3), table, "k", ["v"])
    assert dict(map(tuple, read_keyed(spark, table).collect())) == want | {k: 3 for k in range(10)}
