"""Edge cases of every operator on small CSV inputs built here.

The people and visits files are invented for the tests: repeated rows, a
NULL identity, leading zeros, a text amount and text ages sort and compare
as text, the way an all-text CSV table reads.
"""

from __future__ import annotations

import collections
import os
import pathlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tablewright import (
    add_row_number,
    add_sequence,
    dedupe_audit,
    dedupe_summary,
    dedupe_with_audit,
    deduplicate,
    dropped_duplicates,
    filter_table,
    join_tables,
    missing_by_id,
    preview,
    project,
    read_csv,
    union_tables,
    write_csv,
)
from tablewright.plans.tables import checkpoint_base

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

VISITS = """ID,place,spend
1,museum,12
1,harbour,9.5
2,market,30
01,park,5
,station,7
99,airport,n/a
"""

MESSY = 'a,b,c\n1,,""\n1, x ,z\n1,"x,y",z\n1,"say ""hi""",z\n1,x\n1,x,y,z\n'


def _file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def people(spark, scratch):
    return read_csv(spark, _file(scratch, "people.csv", PEOPLE))


@pytest.fixture()
def visits(spark, scratch):
    return read_csv(spark, _file(scratch, "visits.csv", VISITS))


def ids(df, column="ID"):
    return sorted((r[column] for r in df.collect()), key=lambda v: (v is not None, v or ""))


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


# De-duplication


def test_whole_row_dedupe_keeps_distinct_rows(people):
    assert deduplicate(people).count() == 6


def test_whole_row_dropped_rows_are_the_removed_copies(people):
    dropped = dropped_duplicates(people)
    assert ids(dropped) == ["2", "2"]
    assert [tuple(r) for r in dedupe_summary(people).collect()] == [(8, 6, 2)]


def test_report_by_identity_lists_only_missing_ids(people):
    reported = missing_by_id(people, deduplicate(people), ["ID"])
    assert [r["name"] for r in reported.collect()] == ["Di"]
    assert reported.columns[0] == "ID"


def test_keyed_dedupe_keeps_smallest_row(people):
    kept = deduplicate(people, ["name", "city"], ["ID"])
    assert ids(kept) == [None, "1", "10", "2"]


def test_keyed_dropped_rows(people):
    assert ids(dropped_duplicates(people, ["name", "city"], ["ID"])) == ["11", "2", "2", "3"]


def test_keyed_report_by_identity(people):
    kept = deduplicate(people, ["name", "city"], ["ID"])
    assert ids(missing_by_id(people, kept, ["ID"])) == [None, "11", "3"]


def test_audit_is_the_input_bag_with_one_kept_row_per_key(people):
    audit = dedupe_audit(people, ["name", "city"], ["ID"])
    assert rows(audit.drop("outcome")) == rows(people)
    outcomes = collections.Counter(r["outcome"] for r in audit.collect())
    assert outcomes == {"kept": 4, "dropped": 4}
    kept = audit.where("outcome = 'kept'").drop("outcome")
    assert rows(kept) == rows(deduplicate(people, ["name", "city"], ["ID"]))


def test_dedupe_is_idempotent(people):
    once = deduplicate(people, ["name"], ["ID"])
    assert rows(deduplicate(once, ["name"], ["ID"])) == rows(once)


def test_dedupe_does_not_change_under_repartition(people):
    a = dedupe_audit(people, ["city"], ["ID"])
    b = dedupe_audit(people.repartition(5), ["city"], ["ID"])
    assert rows(a) == rows(b)


def test_heavily_repeated_row_is_regenerated_exactly(spark):
    from tablewright.operators.bags import replicate_rows

    counted = spark.createDataFrame([("a", 250_003), ("b", 1), ("c", 0)], "v string, n long")
    out = replicate_rows(counted, "n", chunk=1000)
    assert out.columns == ["v"]
    assert rows(out) == {("a",): 250_003, ("b",): 1}


def test_empty_input_gives_empty_results(spark, people):
    empty = people.limit(0)
    assert deduplicate(empty).count() == 0
    assert dropped_duplicates(empty, ["ID"]).count() == 0
    assert [tuple(r) for r in dedupe_summary(empty, ["ID"]).collect()] == [(0, 0, 0)]


def test_map_payload_passes_and_map_keys_are_rejected(spark):
    nested = spark.createDataFrame(
        [(1, ["x"], {"k": "v"}), (1, ["x"], {"k": "v"}), (2, None, None)],
        "id bigint, tags array<string>, attrs map<string,string>",
    )
    assert deduplicate(nested).count() == 2
    assert dropped_duplicates(nested).count() == 1
    assert deduplicate(nested, ["id"]).count() == 2
    with pytest.raises(ValueError):
        deduplicate(nested, ["attrs"])


def test_awkward_names_work_as_keys_and_projections(spark):
    df = spark.createDataFrame(
        [("1", "a", "b", "c", "s"), ("1", "a", "b", "c", "s"), ("2", "d", "e", "f", "t")],
        "id string, `first name` string, `a.b` string, `x,y` string, sequence string",
    )
    assert deduplicate(df, ["first name", "a.b"]).count() == 2
    assert project(df, ["x,y", "a.b"]).columns == ["x,y", "a.b"]
    labelled = add_sequence(df, 2, "S", ["id", "first name"])
    assert "sequence" in labelled.columns
    assert sorted(r["sequence generator"] for r in labelled.collect()) == ["S01", "S02", "S03"]


# Filters and sorting


def test_text_ages_compare_as_numbers_against_a_number(people):
    assert ids(filter_table(people, basic="age > 30")) == ["1", "10", "3"]


def test_text_ages_compare_as_text_against_text(people):
    assert ids(filter_table(people, basic="age > '30'")) == ["1", "2", "2", "2", "3"]


def test_text_amount_against_a_number_depends_on_ansi(spark, visits):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        with pytest.raises(Exception):
            filter_table(visits, basic="spend > 9").collect()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        kept = filter_table(visits, basic="spend > 9")
        assert sorted(r["place"] for r in kept.collect()) == ["market", "museum"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_try_cast_agrees_in_both_ansi_modes(spark, visits):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            kept = filter_table(visits, basic="try_cast(spend AS DOUBLE) > 9")
            assert sorted(r["place"] for r in kept.collect()) == ["harbour", "market", "museum"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_predicate_may_use_unselected_columns(people):
    out = filter_table(people, ["name"], basic="city = 'Oslo'")
    assert out.columns == ["name"]
    assert [r["name"] for r in out.collect()] == ["Ada", "Ada"]


def test_advanced_predicate_replaces_basic(people):
    with pytest.warns(UserWarning):
        out = filter_table(people, basic="city = 'Oslo'", advanced="name LIKE 'B%'")
    assert ids(out) == ["2", "2", "2"]


def test_no_predicate_keeps_every_row(people):
    assert filter_table(people, ["ID", "name"]).count() == 8


def test_sort_on_text_orders_by_code_point_nulls_first(people):
    out = filter_table(people, ["age"], order_by=["age"])
    assert [r["age"] for r in out.collect()] == [None, "100", "28", "36", "41", "9", "9", "9"]


def test_a_bare_string_sort_is_one_name(people):
    out = filter_table(people, ["age"], order_by="age")
    assert [r["age"] for r in out.collect()][:2] == [None, "100"]


def test_preview_after_sort_is_the_top(people):
    out = preview(filter_table(people, ["ID"], order_by=["ID"]), 3)
    assert [r["ID"] for r in out.collect()] == [None, "1", "10"]


def test_predicate_must_be_one_expression(people):
    with pytest.raises(Exception):
        filter_table(people, basic="age > 1 ORDER BY age").collect()


# Joins and unions


def test_equi_join(people, visits):
    out = join_tables(people, visits, "table1.ID = table2.ID", ["name"], ["place"])
    assert out.columns == ["t1_name", "t2_place"]
    assert out.count() == 5


def test_theta_join(people, visits):
    assert join_tables(people, visits, "table1.ID < table2.ID", ["ID"], ["ID"]).count() == 10


@pytest.mark.parametrize(
    "how,expected,right_columns",
    [("left", 9, ["ID"]), ("right", 8, ["ID"]), ("full", 12, ["ID"]), ("left_semi", 4, []), ("left_anti", 4, [])],
)
def test_join_types(people, visits, how, expected, right_columns):
    out = join_tables(people, visits, "table1.ID = table2.ID", ["ID"], right_columns, how=how)
    assert out.count() == expected


def test_semi_join_rejects_right_columns(people, visits):
    with pytest.raises(ValueError):
        join_tables(people, visits, "table1.ID = table2.ID", ["ID"], ["place"], how="left_anti")


def test_trailing_clauses_in_a_condition_are_rejected(people, visits):
    with pytest.raises(Exception):
        join_tables(people, visits, "table1.ID = table2.ID WHERE 1 = 0", ["ID"], ["ID"])


def test_self_join(people):
    out = join_tables(people, people, "table1.name = table2.name", ["ID"], ["ID"])
    assert out.columns == ["t1_ID", "t2_ID"]
    assert out.count() == 4 + 9 + 4 + 1


def test_union_by_position_keeps_duplicates(people, visits):
    out = union_tables(people, visits, ["ID", "name"], ["ID", "place"])
    assert out.columns == ["t1_ID", "t1_name"]
    assert out.count() == 14


def test_union_needs_equal_column_lists(people, visits):
    with pytest.raises(ValueError):
        union_tables(people, visits, ["ID", "name"], ["ID"])


def test_union_of_number_and_text_reads_as_text(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([("n/a",)], "y string")
    out = union_tables(a, b, ["x"], ["y"])
    assert sorted(r[0] for r in out.collect()) == ["1", "n/a"]


# Numbering and labels


def test_labels_follow_text_order_of_ids(people):
    out = add_sequence(people, 3, "P", ["ID"])
    got = sorted(((r["sequence generator"], r["ID"]) for r in out.collect()))
    assert [g[0] for g in got] == [f"P00{i}" for i in range(1, 9)]
    assert [g[1] for g in got] == [None, "1", "10", "11", "2", "2", "2", "3"]
    assert out.columns == ["ID", "name", "city", "age", "sequence generator"]


def test_overflow_widens_or_truncates(spark):
    df = spark.range(1, 13)
    widen = add_sequence(df, 1, "N", ["id"], name="seq")
    cut = add_sequence(df, 1, "N", ["id"], name="seq", overflow="truncate")
    assert [r["seq"] for r in widen.orderBy("id").collect()][-3:] == ["N10", "N11", "N12"]
    assert [r["seq"] for r in cut.orderBy("id").collect()][-3:] == ["N1", "N1", "N1"]


def test_bad_label_arguments_are_rejected(people):
    with pytest.raises(ValueError):
        add_sequence(people, 0, "P", ["ID"])
    with pytest.raises(ValueError):
        add_sequence(people, 3, None, ["ID"])


def test_row_numbers_equal_the_global_window_with_many_buckets(spark, monkeypatch):
    from pyspark.sql import Window

    # A hot key (k = 7 on a third of the rows), NULL keys and ties.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7))
        .when(F.col("id") % 17 == 0, F.lit(None))
        .otherwise(F.col("id") % 101)
        .alias("k"),
        (F.col("id") % 5).alias("v"),
    )
    out = add_row_number(df, ["k"], "n")
    got = sorted(r["n"] for r in out.collect())
    assert got == list(range(1, 3001))
    # Each key's numbers form the same block as under one global window.
    ref = df.withColumn("n", F.row_number().over(Window.orderBy("k")))
    span = lambda d: {r[0]: (r[1], r[2]) for r in d.groupBy("k").agg(F.min("n"), F.max("n")).collect()}
    assert span(out) == span(ref)


def test_numbering_plan_has_no_single_partition_exchange(spark, monkeypatch):
    out = add_row_number(spark.range(0, 2000), ["id"], "n")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


# CSV scan and sink


def test_messy_csv_reads_with_default_rules(spark, scratch):
    df = read_csv(spark, _file(scratch, "messy.csv", MESSY))
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("1", None, None),
        ("1", " x ", "z"),
        ("1", "x,y", "z"),
        ("1", '"say ""hi"""', "z"),
        ("1", "x", None),
        ("1", "x", "y"),
    ]


def test_default_writer_trims_and_quotes_empty_text(spark, scratch):
    df = spark.createDataFrame([(" x ", None, "")], "a string, b string, c string")
    out = os.path.join(scratch, "out")
    write_csv(df, out, header=False)
    parts = [f for f in os.listdir(out) if f.startswith("part-") and os.path.getsize(os.path.join(out, f))]
    text = "".join(open(os.path.join(out, f)).read() for f in parts)
    assert text == 'x,,""\n'


def test_single_file_write_has_one_part(spark, scratch, people):
    out = os.path.join(scratch, "single")
    write_csv(people.repartition(4), out, single_file=True)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    assert read_csv(spark, out).count() == 8


def test_single_file_is_written_from_compressed_columns(spark, scratch):
    def saved_bytes():
        folder = pathlib.Path(checkpoint_base(spark).removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.glob("tablewright/single-file-rows-*/*.parquet"))

    before, out = saved_bytes(), pathlib.Path(scratch, "single")
    write_csv(spark.range(200_000).selectExpr("id", "concat('place-', id % 50) as place"), str(out), single_file=True)
    (part,) = out.glob("part-*")
    assert 0 < saved_bytes() - before < part.stat().st_size / 2


def test_lossless_options_keep_text_exactly(spark, scratch):
    from tablewright.sources.csv import LOSSLESS_READ, LOSSLESS_WRITE

    # Invented free text with new lines, quotes, commas, tabs and spaces.
    data = [("1", ' a\n"b", c\t '), ("2", ""), ("3", None)]
    df = spark.createDataFrame(data, "id string, notes string")
    out = os.path.join(scratch, "free")
    write_csv(df, out, **LOSSLESS_WRITE)
    back = read_csv(spark, out, **LOSSLESS_READ)
    assert rows(back) == rows(df)


def test_unknown_path_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        read_csv(spark, os.path.join(scratch, "missing.csv")).collect()


def test_dedupe_with_audit_returns_kept_dropped_and_counts(people):
    kept, dropped, summary = dedupe_with_audit(people)
    assert (kept.count(), dropped.count()) == (6, 2)
    assert [tuple(r) for r in summary.collect()] == [(8, 6, 2)]
    kept, dropped, summary = dedupe_with_audit(people, id_cols=["ID"])
    assert [r["name"] for r in dropped.collect()] == ["Di"]
    assert [tuple(r) for r in summary.collect()] == [(8, 6, 1)]


def test_shared_identity_matches_retyped_names(spark):
    from tablewright.functions.text import loose_text
    from tablewright.operators.matching import shared_identity

    # Invented people: one signs up three times with the name retyped
    # (case, spaces, decomposed accent), one twice under the same id.
    rows_in = [
        ("1", "Jos\u00e9 Ada", "jose@x.test"),
        ("2", " JOS\u00c9  ADA", "JOSE@x.test"),
        ("3", "Jose\u0301 Ada", "jose@x.test"),
        ("4", "Jose Ada", "jose@x.test"),
        ("5", "Bo", "bo@x.test"),
        ("5", "Bo", "bo@x.test"),
        ("6", None, "bo@x.test"),
    ]
    df = spark.createDataFrame(rows_in, "id string, name string, email string")
    out = shared_identity(df, "id", [loose_text(F.col("name")), loose_text(F.col("email"))])
    assert sorted((r["id"], r["ids_in_group"]) for r in out.collect()) == [("1", 3), ("2", 3), ("3", 3)]


def test_audit_by_row_id_matches_the_general_audit(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None), (6, "a\n"), (7, "c"), (8, "a")],
        "doc_id long, text string",
    )
    by_id = dedupe_audit(docs, ["text"], ["doc_id"], row_id="doc_id")
    general = dedupe_audit(docs, ["text"], ["doc_id"])
    assert rows(by_id) == rows(general)
    kept = sorted(r["doc_id"] for r in by_id.where("outcome = 'kept'").collect())
    assert kept == [1, 3, 4, 6, 7]


def test_numbering_spreads_a_hot_group_of_identical_copies(spark, monkeypatch):
    from tablewright.operators import bags

    monkeypatch.setattr(bags, "CHUNK_ROWS", 100)
    # A third of the rows are one identical row; the rest are distinct.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit("same")).otherwise(F.col("id").cast("string")).alias("v"),
    )
    out = add_row_number(df, ["k"], "n")
    got = out.collect()
    assert sorted(r["n"] for r in got) == list(range(1, 3001))
    hot = sorted(r["n"] for r in got if r["k"] == -1)
    assert hot == list(range(1, 1001))
    rest = sorted((r["k"], r["n"]) for r in got if r["k"] != -1)
    assert [n for _, n in rest] == list(range(1001, 3001))


def test_one_column_null_rows_need_the_lossless_options(spark, scratch):
    from tablewright.sources.csv import LOSSLESS_READ, LOSSLESS_WRITE

    df = spark.createDataFrame([("a",), (None,), ("",), (" b ",)], "v string")
    plain, lossless = os.path.join(scratch, "plain"), os.path.join(scratch, "lossless")
    write_csv(df, plain, single_file=True)
    write_csv(df, lossless, single_file=True, **LOSSLESS_WRITE)
    # Under default options the NULL row is an empty line, which is skipped.
    assert read_csv(spark, plain).count() == 3
    assert rows(read_csv(spark, lossless, **LOSSLESS_READ)) == rows(df)


def test_row_ids_of_nulls_and_repeats_are_tagged_alike(people):
    docs = people.select(F.monotonically_increasing_id().alias("doc_id"), F.col("name").alias("text"))
    got = rows(dedupe_audit(docs, ["text"], ["doc_id"], row_id="doc_id"))
    assert got == rows(dedupe_audit(docs, ["text"], ["doc_id"]))


def test_numbers_over_more_than_a_thousand_partitions(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "1100")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 20000, numPartitions=4).select((F.col("id") * 7919 % 20011).alias("k"))
        got = sorted(tuple(r) for r in add_row_number(df, ["k"], "n").collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [n for _, n in got] == list(range(1, 20001))


def test_names_are_found_whatever_their_case(spark):
    people = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    missing = missing_by_id(people, people.where("id = 1"))
    assert missing.columns == ["id", "name"] and [tuple(r) for r in missing.collect()] == [(2, "b")]
    left, right = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([("b",)], "y string")
    assert sorted(r[0] for r in union_tables(left, right, ["X"], ["Y"]).collect()) == ["1", "b"]
