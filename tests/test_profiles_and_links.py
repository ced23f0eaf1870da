"""Key, conflict and join-column profiles, typed reading of text, and linked records on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.operators import matching
from tablewright.operators.components import components
from tablewright.operators.matching import linked_records
from tablewright.plans.preparation import person_master_table, read_age, read_amount, read_date
from tablewright.plans.tables import checkpoint_base


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_linked_records_follow_chains_and_rows_without_a_record(spark):
    table = spark.createDataFrame(
        [("d", "1", None), ("c", "2", "x"), (None, "1", "x"), ("b", None, "y"), ("a", "y", None), ("b", None, None)],
        "name string, mail string, phone string",
    )
    assert rows(linked_records(table, "name", ["mail", "phone"])) == [("a", "a", 1), ("b", "b", 1), ("c", "c", 2), ("d", "c", 2)]
    assert rows(linked_records(table.limit(0), "name", ["mail"])) == []


def test_linked_records_follow_only_keys_that_several_records_share(spark, monkeypatch):
    followed = []
    monkeypatch.setattr(matching, "components", lambda links: followed.extend(rows(links)) or components(links))
    table = spark.createDataFrame(
        [("a", "1", "x"), ("b", "2", "x"), ("b", "2", "x"), ("c", "3", "y"), ("d", None, None), (None, "4", None), (None, None, None)],
        "name string, mail string, phone string",
    )
    assert rows(linked_records(table, "name", ["mail", "phone"])) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1)]
    assert {(a, b) for a, b in followed if a != b} == {("ab", "aa")}


def test_best_records_of_persons_are_made_from_people_as_they_are_found(spark, scratch):
    # Made-up people: a person known under two numbers and a lead, and a number without any values.
    contacts = [("1", "Ann  Lee", "Rome", "a@x", "12"), ("1", "Ann  Lee", "Rome", "a@x", "12"), ("2", "An Lee", None, "a@x", None), ("3", None, "", None, " "), (None, "Bo", "Bonn", None, "12")]
    columns = [F.lit(None).cast("string").alias(c) for c in ("age", "country", "signup_date", "notes")]
    spark.createDataFrame(contacts, "id string, full_name string, city string, email string, phone string").select("*", *columns).write.parquet(f"{scratch}/contacts.parquet")
    leads = [("7", "An Lee", "Oslo", None, "a@y", "1-2", "web", "2024")]
    names = ("lead_ref", "name", "town", "age_years", "email_address", "phone_number", "source", "created")
    spark.createDataFrame(leads, ", ".join(f"{c} string" for c in names)).write.parquet(f"{scratch}/leads.parquet")
    written = f"{checkpoint_base(spark).removeprefix('file:')}/tablewright"
    before = set(os.listdir(written)) if os.path.isdir(written) else set()
    assert rows(person_master_table(spark, scratch)) == [("C1", 3, "An Lee", "Oslo", "a@x", "12"), ("C3", 1, None, None, None, None)]
    assert {folder.split("-")[0] for folder in set(os.listdir(written)) - before} == {"links", "persons"}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (1, 0)], "a long, b long")
    got = dict(tuple(r) for r in components(links).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_typed_values(spark):
    def read(function, texts):
        frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
        return [r[0] for r in frame.orderBy("n").select(function(F.col("text"))).collect()]

    assert read(read_age, [" 41.0", "0", "0120", "121", "-1", "n/a", "", None, "9" * 60, "7\n"]) == [41, 0, 120] + [None] * 7
    day = dt.date(2024, 2, 29)
    assert read(read_date, ["2024-02-29", " 29/02/2024 ", "2024-02-29T23:59:59"]) == [day] * 3
    assert read(read_date, ["2023-02-29", "31/04/2024", "2024-02-29T24:00:00", "02-29", None]) == [None] * 5
    assert read(read_amount, ["1,234.50", " -12 ", "1234567.5"]) == [Decimal("1234.50"), Decimal(-12), Decimal("1234567.50")]
    assert read(read_amount, ["12,34", "1.234", "1234,567", "1" * 17, "", None]) == [None] * 6
