"""Join and union queries between visits, contacts, leads, places and age bands.

Contact numbers match only by exact text. About a tenth of all visits carry
the house account '1000', a heavily skewed key: the equi-joins below shuffle
on the key and rely on adaptive execution to split that key's partition (or
to broadcast a side it measures small), so no task receives all of it. Right
and full joins, which it can't split, are put together from parts that it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import loose_text, to_number
from tablewright.operators.combine import join_tables, union_tables
from tablewright.operators.dedupe import deduplicate, missing_by_id
from tablewright.operators.filtering import filter_table, preview
from tablewright.plans.jobs import PREVIEW_ROWS, save_as_csv
from tablewright.plans.selection import SPEND_NUMBER_SQL
from tablewright.plans.tables import load, work_folder


def join_visits_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Each visit with every contact record of the same number (inner join).

    The join is computed once, written to a new folder and previewed, as the
    join job does; all its rows are returned.
    """
    visits, contacts = load(spark, tables, "visits"), load(spark, tables, "contacts")
    args = dict(
        on="table1.id = table2.id",
        left_columns=["visit_id", "place", "spend"],
        right_columns=["full_name", "city"],
        how="inner",
    )
    joined = save_as_csv(join_tables(visits, contacts, **args), work_folder(spark, "join_visits_contacts"))
    preview(joined, PREVIEW_ROWS).collect()
    return joined


JOIN_VISITS_CONTACTS_SQL = (
    "SELECT v.visit_id AS t1_visit_id, v.place AS t1_place, v.spend AS t1_spend, "
    "c.full_name AS t2_full_name, c.city AS t2_city FROM visits v JOIN contacts c ON v.id = c.id"
)


def left_join_visits_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Every visit with the names of matching contacts, NULL where none match."""
    return join_tables(
        load(spark, tables, "visits"), load(spark, tables, "contacts"),
        "table1.id = table2.id", ["visit_id", "id"], ["full_name"], how="left",
    )


LEFT_JOIN_VISITS_CONTACTS_SQL = (
    "SELECT v.visit_id AS t1_visit_id, v.id AS t1_id, c.full_name AS t2_full_name "
    "FROM visits v LEFT JOIN contacts c ON v.id = c.id"
)


def right_join_visits_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Every contact record with its visits, NULL visit for contacts never seen."""
    return join_tables(
        load(spark, tables, "visits"), load(spark, tables, "contacts"),
        "table1.id = table2.id", ["visit_id"], ["id", "full_name"], how="right",
    )


RIGHT_JOIN_VISITS_CONTACTS_SQL = (
    "SELECT v.visit_id AS t1_visit_id, c.id AS t2_id, c.full_name AS t2_full_name "
    "FROM visits v RIGHT JOIN contacts c ON v.id = c.id"
)


def full_join_visits_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Visits and contacts combined, unmatched rows of both sides kept."""
    return join_tables(
        load(spark, tables, "visits"), load(spark, tables, "contacts"),
        "table1.id = table2.id", ["visit_id", "id"], ["id", "full_name"], how="full",
    )


FULL_JOIN_VISITS_CONTACTS_SQL = (
    "SELECT v.visit_id AS t1_visit_id, v.id AS t1_id, c.id AS t2_id, c.full_name AS t2_full_name "
    "FROM visits v FULL OUTER JOIN contacts c ON v.id = c.id"
)


def semi_join_visits_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Visits whose number belongs to a known contact, once each."""
    return join_tables(
        load(spark, tables, "visits"), load(spark, tables, "contacts"),
        "table1.id = table2.id", ["visit_id", "id", "place"], [], how="left_semi",
    )


SEMI_JOIN_VISITS_CONTACTS_SQL = (
    "SELECT v.visit_id AS t1_visit_id, v.id AS t1_id, v.place AS t1_place FROM visits v "
    "WHERE EXISTS (SELECT 1 FROM contacts c WHERE c.id = v.id)"
)


def anti_join_orphan_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits whose number matches no contact record; NULL numbers included."""
    return join_tables(
        load(spark, tables, "visits"), load(spark, tables, "contacts"),
        "table1.id = table2.id", ["visit_id", "id", "received_at"], [], how="left_anti",
    )


ANTI_JOIN_ORPHAN_VISITS_SQL = (
    "SELECT v.visit_id AS t1_visit_id, v.id AS t1_id, v.received_at AS t1_received_at FROM visits v "
    "WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.id = v.id)"
)


def contacts_missing_from_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Contact records whose number never appears among visits, id first."""
    return missing_by_id(load(spark, tables, "contacts"), load(spark, tables, "visits"), ["id"])


CONTACTS_MISSING_FROM_VISITS_SQL = (
    "SELECT id, full_name, city, age, email, phone, country, signup_date, notes FROM contacts c "
    "WHERE NOT EXISTS (SELECT 1 FROM visits v WHERE v.id = c.id)"
)


def self_join_places_same_city(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered pairs of places in the same city, one table on both sides."""
    places = load(spark, tables, "places")
    return join_tables(places, places, "table1.city = table2.city", ["place"], ["place"])


SELF_JOIN_PLACES_SAME_CITY_SQL = (
    "SELECT a.place AS t1_place, b.place AS t2_place FROM places a JOIN places b ON a.city = b.city"
)


def contacts_places_same_city(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts paired with the libraries of their home city."""
    return join_tables(
        load(spark, tables, "contacts"), load(spark, tables, "places"),
        "table1.city = table2.city AND table2.category = 'library'", ["id", "city"], ["place"],
    )


CONTACTS_PLACES_SAME_CITY_SQL = (
    "SELECT c.id AS t1_id, c.city AS t1_city, p.place AS t2_place FROM contacts c "
    "JOIN places p ON c.city = p.city AND p.category = 'library'"
)


def leads_matching_contacts_by_email(spark: SparkSession, tables: str) -> DataFrame:
    """Leads already known as contacts by exact e-mail address."""
    return join_tables(
        load(spark, tables, "leads"), load(spark, tables, "contacts"),
        "table1.email_address = table2.email", ["lead_ref", "email_address"], ["id"],
    )


LEADS_MATCHING_CONTACTS_BY_EMAIL_SQL = (
    "SELECT l.lead_ref AS t1_lead_ref, l.email_address AS t1_email_address, c.id AS t2_id "
    "FROM leads l JOIN contacts c ON l.email_address = c.email"
)


def theta_join_age_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Every age band whose inclusive range holds the contact's age.

    There is no equality in the condition. The band table is a small fixed
    register, so Spark broadcasts it and each contact row is compared with
    every band in its own task.
    """
    contacts = load(spark, tables, "contacts")
    bands = load(spark, tables, "age_bands")
    age = F.col("table1.age_number")
    contacts = contacts.withColumn("age_number", to_number(F.col("age")))
    bands = bands.select("band", to_number(F.col("min_age")).alias("low"), to_number(F.col("max_age")).alias("high"))
    on = age.between(F.col("table2.low"), F.col("table2.high"))
    return join_tables(contacts, bands, on, ["id", "age"], ["band"])


THETA_JOIN_AGE_BANDS_SQL = (
    "SELECT c.id AS t1_id, c.age AS t1_age, b.band AS t2_band FROM contacts c JOIN age_bands b ON "
    + SPEND_NUMBER_SQL.format(c="c.age") + " BETWEEN "
    + SPEND_NUMBER_SQL.format(c="b.min_age") + " AND " + SPEND_NUMBER_SQL.format(c="b.max_age")
)


def join_places_filter_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Museum visits that spent over 100, with place names, sorted by name."""
    joined = join_tables(
        load(spark, tables, "visits"), load(spark, tables, "places"),
        "table1.place = table2.place AND table2.category = 'museum'",
        ["visit_id", "spend"], ["place_name"],
    )
    return filter_table(
        joined,
        basic=to_number(F.col("t1_spend")) > 100,
        order_by=["t2_place_name", "t1_visit_id", "t1_spend"],
    )


JOIN_PLACES_FILTER_SORT_SQL = (
    "SELECT v.visit_id AS t1_visit_id, v.spend AS t1_spend, p.place_name AS t2_place_name "
    "FROM visits v JOIN places p ON v.place = p.place WHERE p.category = 'museum' AND "
    + SPEND_NUMBER_SQL.format(c="v.spend")
    + " > 100 ORDER BY t2_place_name, t1_visit_id, t1_spend NULLS FIRST"
)


def dedupe_then_join_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits joined to one contact row per number, so each visit matches once.

    Of several records of one number the smallest, column by column, is joined.
    """
    one_per_id = deduplicate(load(spark, tables, "contacts"), ["id"])
    return join_tables(
        load(spark, tables, "visits"), one_per_id,
        "table1.id = table2.id", ["visit_id", "id", "place"], ["full_name"],
    )


DEDUPE_THEN_JOIN_VISITS_SQL = (
    "SELECT v.visit_id AS t1_visit_id, v.id AS t1_id, v.place AS t1_place, c.full_name AS t2_full_name "
    "FROM visits v JOIN (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY id ORDER BY "
    "full_name NULLS FIRST, city NULLS FIRST, age NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, "
    "country NULLS FIRST, signup_date NULLS FIRST, notes NULLS FIRST) = 1) c ON v.id = c.id"
)


def union_contacts_leads_single_file(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts and leads stacked by position, written as one CSV part file."""
    contacts, leads = load(spark, tables, "contacts"), load(spark, tables, "leads")
    lcols = ["id", "full_name", "city", "age"]
    rcols = ["lead_ref", "name", "town", "age_years"]
    stacked = union_tables(contacts, leads, lcols, rcols)
    stacked = save_as_csv(stacked, work_folder(spark, "union_contacts_leads"), single_file=True)
    preview(stacked, PREVIEW_ROWS).collect()
    return stacked


UNION_CONTACTS_LEADS_SINGLE_FILE_SQL = (
    "SELECT id AS t1_id, full_name AS t1_full_name, city AS t1_city, age AS t1_age FROM contacts "
    "UNION ALL SELECT lead_ref, name, town, age_years FROM leads"
)


def union_then_distinct_people(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts and leads stacked by position, whole-row copies removed."""
    stacked = union_tables(
        load(spark, tables, "contacts"), load(spark, tables, "leads"),
        ["id", "full_name", "city", "email"], ["lead_ref", "name", "town", "email_address"],
    )
    return deduplicate(stacked)


UNION_THEN_DISTINCT_PEOPLE_SQL = (
    "SELECT DISTINCT * FROM (SELECT id AS t1_id, full_name AS t1_full_name, city AS t1_city, "
    "email AS t1_email FROM contacts UNION ALL SELECT lead_ref, name, town, email_address FROM leads)"
)


def leads_matching_contacts_loosely(spark: SparkSession, tables: str) -> DataFrame:
    """Leads known as contacts by e-mail address compared ignoring case.

    Addresses are trimmed and compared under the UNICODE_CI collation, so an
    address typed in upper case still matches; NULL matches nothing. The
    join stays an equi-join on the collated text.
    """
    leads = load(spark, tables, "leads").withColumn("email_key", loose_text(F.col("email_address")))
    contacts = load(spark, tables, "contacts").withColumn("email_key", loose_text(F.col("email")))
    return join_tables(
        leads, contacts, "table1.email_key = table2.email_key", ["lead_ref", "email_address"], ["id"]
    )


LEADS_MATCHING_CONTACTS_LOOSELY_SQL = (
    "SELECT l.lead_ref AS t1_lead_ref, l.email_address AS t1_email_address, c.id AS t2_id "
    "FROM leads l JOIN contacts c ON "
    "lower(nfc_normalize(regexp_replace(trim(l.email_address), ' +', ' ', 'g'))) = "
    "lower(nfc_normalize(regexp_replace(trim(c.email), ' +', ' ', 'g')))"
)
