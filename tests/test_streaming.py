"""Streaming jobs over files that arrive in stages, with restarts in between.

Visits are cut into several parquet files. Some are placed in the source
folder, the job runs, more files arrive, the job runs again from the same
checkpoint, and so on; each run reads one file per micro-batch. The final
outputs must equal the batch answers over all rows.
"""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.sources.keyed_table import read_keyed
from tablewright.sources.uploads import parse_visit_lines
from tablewright.streaming import jobs


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def arriving(spark, odd_tables, scratch):
    """A source folder and a function that adds the next file of visits to it."""
    visits = spark.read.parquet(f"{odd_tables}/visits.parquet")
    chunks = 5
    ranked = visits.withColumn("__part", F.pmod(F.xxhash64(*visits.columns), F.lit(chunks)))
    source = os.path.join(scratch, "source")
    state = {"next": 0}

    def arrive(n=1):
        for _ in range(n):
            i = state["next"]
            if i >= chunks:
                return
            ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(
                os.path.join(scratch, f"staging-{i}")
            )
            staged = os.path.join(scratch, f"staging-{i}")
            for f in os.listdir(staged):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(staged, f), os.path.join(source, f"part-{i}.parquet"))
            state["next"] += 1

    os.makedirs(source)
    return visits, source, arrive


def _stream(spark, source, visits):
    return spark.readStream.schema(visits.schema).option("maxFilesPerTrigger", 1).parquet(source)


def test_filter_and_distinct_streams_survive_restarts(spark, arriving, scratch):
    visits, source, arrive = arriving
    out, ck = os.path.join(scratch, "online"), os.path.join(scratch, "ck1")
    dout, dck = os.path.join(scratch, "distinct"), os.path.join(scratch, "ck2")
    for step in (2, 0, 2, 1):
        arrive(step)
        jobs.filter_stream(_stream(spark, source, visits), F.col("channel") == "online", out, ck)
        jobs.distinct_stream(_stream(spark, source, visits), dout, dck)
    assert bag(spark.read.parquet(out)) == bag(visits.where("channel = 'online'"))
    assert bag(spark.read.parquet(dout)) == bag(visits.distinct())


def test_keyed_first_and_counts_across_batches(spark, arriving, scratch):
    visits, source, arrive = arriving
    table, ck = os.path.join(scratch, "keyed"), os.path.join(scratch, "ck3")
    state, sck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck4")
    for step in (1, 2, 2):
        arrive(step)
        jobs.keep_first_per_key(_stream(spark, source, visits), "visit_id", ["received_at"], table, ck)
        jobs.running_key_counts(_stream(spark, source, visits), "visit_id", state, sck)
    order = [F.col(c).asc_nulls_first() for c in ["received_at", "id", "place", "spend", "currency", "visited_at", "channel"]]
    first = visits.withColumn("r", F.row_number().over(Window.partitionBy("visit_id").orderBy(*order)))
    want = first.where("r = 1").drop("r")
    assert bag(read_keyed(spark, table).select(*visits.columns)) == bag(want)
    total, distinct = visits.count(), visits.select("visit_id").distinct().count()
    got = jobs.read_key_counts(spark, state).collect()[0]
    assert tuple(got) == (total, distinct, total - distinct)


def test_stream_labels_are_gap_free(spark, arriving, scratch):
    visits, source, arrive = arriving
    out, ck = os.path.join(scratch, "labels"), os.path.join(scratch, "ck5")
    for step in (2, 3):
        arrive(step)
        stream = _stream(spark, source, visits).select("visit_id", "received_at")
        jobs.label_stream(stream, ["received_at", "visit_id"], "VS", 10, "label", out, ck)
    labels = [r["label"] for r in spark.read.parquet(out).collect()]
    n = visits.count()
    assert sorted(labels) == [f"VS{i:010d}" for i in range(1, n + 1)]


def test_upload_lines_wait_for_their_registration_and_header(spark, odd_tables, scratch):
    """Registrations come before, between and after the lines of their files,
    and headers after data lines; the job stops after each arrival."""
    uploads = spark.read.parquet(f"{odd_tables}/uploads.parquet").where("upload_id is not null")
    lines = spark.read.parquet(f"{odd_tables}/upload_lines.parquet")
    early = F.col("upload_id") % 2 == 0
    first = F.col("line_no") % 3 == 0
    arrivals = [("uploads", uploads.where(early)), ("lines", lines.where(first)), ("lines", lines.where(~first))]
    arrivals.append(("uploads", uploads.where(~early)))
    folders = {name: os.path.join(scratch, name) for name in ("uploads", "lines", "good", "bad", "state", "checkpoint")}
    for name, table in (("uploads", uploads), ("lines", lines)):
        table.limit(0).write.parquet(folders[name])
    for name, rows in arrivals:
        rows.write.mode("append").parquet(folders[name])
        jobs.typed_upload_stream(
            jobs.table_stream(spark, folders["uploads"]), jobs.table_stream(spark, folders["lines"]),
            folders["good"], folders["bad"], folders["state"], folders["checkpoint"],
        )
    want = parse_visit_lines(uploads, lines)
    good, bad = (spark.read.parquet(folders[name]).drop("batch_id") for name in ("good", "bad"))
    assert want.count() > 0
    assert bag(good) == bag(want.where("status = 'ok'").drop("raw"))
    assert bag(bad) == bag(want.where("status = 'bad'"))
