"""Contacts and visits made ready for analysis, and who is who among contacts and leads.

The tables hold text as people typed it. These jobs give each value its type,
mark or leave out what can't be read, and keep one corrected record per visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import composed, trimmed, without_leading_zeros
from tablewright.operators.matching import linked_records
from tablewright.plans.tables import load, replace_table, work_folder

OLDEST_AGE = 120
#: Whole years, also written like 41.0; the group holds the digits that count.
AGE_TEXT = r"\A0*([0-9]{1,3})(\.0)?\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
DAY_FIRST_DATE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
#: An amount with a comma before every three digits, or with none.
AMOUNT_TEXT = r"\A-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?\z"


def read_age(text: Column) -> Column:
    """Years from 0 to 120; anything else is NULL."""
    years = F.regexp_extract(F.trim(text), AGE_TEXT, 1).try_cast("int")
    return F.when(years <= OLDEST_AGE, years)


def read_date(text: Column) -> Column:
    """A date typed as 2024-05-31, 31/05/2024 or 2024-05-31T09:30:00; NULL if it or its time doesn't exist."""
    text = F.trim(text)
    day_first = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    iso = F.when(text.rlike(ISO_DATE), F.substring(text, 1, 10)).when(text.rlike(DAY_FIRST_DATE), day_first)
    return iso.try_cast("date")


def read_amount(text: Column) -> Column:
    """An exact amount such as 1,234.50 or -12; NULL if it isn't one or has over 16 digits before the dot."""
    text = F.trim(text)
    return F.when(text.rlike(AMOUNT_TEXT), F.replace(text, F.lit(","), F.lit("")).try_cast("decimal(18,2)"))


def standardise_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with clean, typed columns, one row per row.

    `unreadable` names the columns, of age and signup_date, that hold a value
    which can't be read and is NULL in the result.
    """
    age, signup_date = read_age(F.col("age")), read_date(F.col("signup_date"))
    unread = [
        F.when(trimmed(F.col(name)).isNotNull() & value.isNull(), F.lit(name))
        for name, value in (("age", age), ("signup_date", signup_date))
    ]

    def name(column: str) -> Column:
        return F.regexp_replace(trimmed(composed(column)), " +", " ").alias(column)

    return contacts.select(
        without_leading_zeros(F.col("id")).alias("id"),
        name("full_name"),
        name("city"),
        age.alias("age"),
        F.lower(trimmed(F.col("email"))).alias("email"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"),
        F.upper(trimmed(F.col("country"))).alias("country"),
        signup_date.alias("signup_date"),
        F.nullif("notes", F.lit("")).alias("notes"),
        F.nullif(F.concat_ws(",", *unread), F.lit("")).alias("unreadable"),
    )


def contacts_standardised(spark: SparkSession, tables: str) -> DataFrame:
    """The contacts table with clean, typed columns, written to a folder."""
    return replace_table(standardise_contacts(load(spark, tables, "contacts")), work_folder(spark, "contacts"))


CONTACTS_STANDARDISED_SQL = """
WITH cleaned AS (
    SELECT *, nullif(trim(age, ' '), '') AS typed_age, nullif(trim(signup_date, ' '), '') AS typed_date FROM contacts
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(typed_age, '[0-9]+(\\.0)?') AND TRY_CAST(typed_age AS DOUBLE) <= 120
            THEN CAST(TRY_CAST(typed_age AS DOUBLE) AS INTEGER) END AS age,
        CASE WHEN regexp_full_match(typed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(typed_date AS DATE)
            WHEN regexp_full_match(typed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(TRY_CAST(typed_date AS TIMESTAMP) AS DATE)
            WHEN regexp_full_match(typed_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(typed_date, '%d/%m/%Y') AS DATE) END AS signup_date
    ) FROM cleaned
)
SELECT nullif(ltrim(trim(id, ' '), '0'), '') AS id,
    nullif(regexp_replace(trim(nfc_normalize(full_name), ' '), ' +', ' ', 'g'), '') AS full_name,
    nullif(regexp_replace(trim(nfc_normalize(city), ' '), ' +', ' ', 'g'), '') AS city,
    age, nullif(lower(trim(email, ' ')), '') AS email, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
    nullif(upper(trim(country, ' ')), '') AS country, signup_date, nullif(notes, '') AS notes,
    nullif(concat_ws(',', CASE WHEN typed_age IS NOT NULL AND age IS NULL THEN 'age' END,
        CASE WHEN typed_date IS NOT NULL AND signup_date IS NULL THEN 'signup_date' END), '') AS unreadable
FROM typed
"""


def corrected_visits(visits: DataFrame, places: DataFrame) -> DataFrame:
    """One record per visit number, the last received, with its amount typed and its place attached.

    Of records received at the same time the largest one stays, comparing the
    other columns in turn. Each task reduces the records it reads before they
    are shuffled.
    """
    others = [c for c in visits.columns if c not in ("visit_id", "received_at")]
    last = visits.groupBy("visit_id").agg(F.max(F.struct("received_at", *others)).alias("last")).select("visit_id", "last.*")
    known = places.select(F.col("place").alias("known_place"), "place_name", "city", "category")
    cleaned = last.select(
        "visit_id",
        "visited_at",
        without_leading_zeros(F.col("id")).alias("contact_number"),
        F.upper(F.trim("place")).alias("place_code"),
        read_amount(F.col("spend")).alias("spend"),
        "currency",
        "channel",
    )
    return cleaned.join(known, F.col("place_code") == F.col("known_place"), "left").drop("known_place")


def visit_master_table(spark: SparkSession, tables: str) -> DataFrame:
    """One corrected record per visit with its place, and whether its contact is known, written to a folder."""
    visits = corrected_visits(load(spark, tables, "visits"), load(spark, tables, "places"))
    numbers = load(spark, tables, "contacts").select(without_leading_zeros(F.col("id")).alias("number"))
    joined = visits.join(numbers.where("number IS NOT NULL").distinct(), F.col("contact_number") == F.col("number"), "left")
    prepared = joined.select(
        "visit_id",
        "visited_at",
        "contact_number",
        F.col("number").isNotNull().alias("known_contact"),
        "place_code",
        "place_name",
        "city",
        "category",
        "spend",
        "currency",
        "channel",
    )
    return replace_table(prepared, work_folder(spark, "visits"))


CORRECTED_VISITS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC, id DESC NULLS LAST, place DESC NULLS LAST,
        spend DESC NULLS LAST, currency DESC NULLS LAST, channel DESC NULLS LAST, visited_at DESC NULLS LAST) AS rank
    FROM visits
), corrected AS (
    SELECT visit_id, visited_at, nullif(ltrim(trim(id, ' '), '0'), '') AS contact_number,
        upper(trim(r.place, ' ')) AS place_code, place_name, city, category,
        CASE WHEN regexp_full_match(trim(spend, ' '), '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\\.[0-9]{1,2})?')
            THEN TRY_CAST(replace(trim(spend, ' '), ',', '') AS DECIMAL(18,2)) END AS spend,
        currency, channel
    FROM ranked r LEFT JOIN places p ON upper(trim(r.place, ' ')) = p.place WHERE rank = 1
)
"""

VISIT_MASTER_TABLE_SQL = CORRECTED_VISITS_SQL + """
SELECT visit_id, visited_at, contact_number,
    coalesce(contact_number IN (SELECT ltrim(trim(id, ' '), '0') FROM contacts WHERE id IS NOT NULL), false) AS known_contact,
    place_code, place_name, city, category, spend, currency, channel
FROM corrected
"""


def monthly_spend_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Visits, distinct visitors and money spent per month, place category and currency."""
    visits = corrected_visits(load(spark, tables, "visits"), load(spark, tables, "places"))
    month = F.trunc(F.col("visited_at").cast("date"), "month").alias("month")
    return visits.groupBy(month, "category", "currency").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("contact_number").alias("visitors"),
        F.count_if(F.col("spend").isNull()).alias("unreadable"),
        F.sum("spend").alias("total_spend"),
    )


MONTHLY_SPEND_BY_CATEGORY_SQL = CORRECTED_VISITS_SQL + """
SELECT CAST(date_trunc('month', visited_at) AS DATE) AS month, category, currency, count(*) AS visits,
    count(DISTINCT contact_number) AS visitors, count(*) - count(spend) AS unreadable,
    CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend
FROM corrected GROUP BY ALL
"""


def people_across_contacts_and_leads(spark: SparkSession, tables: str) -> DataFrame:
    """The person behind each contact number and lead, by shared e-mail addresses and phone numbers.

    Contact numbers are named C and the number, leads L and their reference.
    """

    def people(table: str, letter: str, record: str, email: str, phone: str) -> DataFrame:
        return load(spark, tables, table).select(
            F.concat(F.lit(letter), record).alias("record"),
            F.lower(trimmed(F.col(email))).alias("email"),
            F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit("")).alias("phone"),
        )

    contacts = people("contacts", "C", "id", "email", "phone")
    leads = people("leads", "L", "lead_ref", "email_address", "phone_number")
    return linked_records(contacts.unionByName(leads), "record", ["email", "phone"])


PEOPLE_ACROSS_CONTACTS_AND_LEADS_SQL = """
WITH RECURSIVE people AS (
    SELECT coalesce('C' || id, 'N' || row_number() OVER ()) AS record, email, phone FROM contacts
    UNION ALL SELECT 'L' || lead_ref, email_address, phone_number FROM leads
), keys AS (
    SELECT record, 'e' || lower(trim(email, ' ')) AS key FROM people WHERE trim(email, ' ') <> ''
    UNION SELECT record, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM people WHERE regexp_matches(phone, '[0-9]')
), links AS (
    SELECT DISTINCT a.record, b.record AS other FROM keys a JOIN keys b USING (key)
), reached AS (
    SELECT DISTINCT record, record AS other FROM people
    UNION SELECT r.record, l.other FROM reached r JOIN links l ON r.other = l.record
)
SELECT record, min(other) AS person, count(*) FILTER (WHERE other NOT LIKE 'N%') AS records
FROM reached WHERE record NOT LIKE 'N%' GROUP BY record
"""


def person_master_table(spark: SparkSession, tables: str) -> DataFrame:
    """One record per person with the best value of each column, written to a folder.

    Of a person's contact and lead records, the value that most distinct rows hold
    is taken for each column by itself, the smallest of equally frequent ones.
    """
    contacts, leads = load(spark, tables, "contacts").distinct(), load(spark, tables, "leads").distinct()
    as_contacts = leads.select(
        F.col("name").alias("full_name"), F.col("town").alias("city"), F.col("email_address").alias("email"),
        F.col("phone_number").alias("phone"), F.concat(F.lit("L"), "lead_ref").alias("notes"),
        *[F.lit(None).cast("string").alias(c) for c in ("id", "age", "country", "signup_date")],
    )
    # The record's name travels in the free-text column, which standardising leaves as it is.
    rows = contacts.withColumn("notes", F.concat(F.lit("C"), "id")).unionByName(as_contacts)
    best = ["full_name", "city", "email", "phone"]
    rows = standardise_contacts(rows).where("notes is not null").select(F.col("notes").alias("of_record"), *best)
    people = people_across_contacts_and_leads(spark, tables)
    values = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(best)])
    # Every record has a row, and one without values gives a row of NULLs, so no person is lost.
    each = F.explode_outer(F.filter(values, lambda v: v["value"].isNotNull())).alias("v")
    held = rows.join(people, F.col("of_record") == F.col("record")).select("person", "records", each)
    votes = held.groupBy("person", "records", "v.position", "v.value").agg(F.count(F.lit(1)).alias("n"))

    def most_held(position: int) -> Column:
        vote = F.when(F.col("position") == position, F.struct(-F.col("n"), "value"))
        return F.min(vote).getField("value").alias(best[position])

    table = votes.groupBy("person", "records").agg(*[most_held(i) for i in range(len(best))])
    return replace_table(table, work_folder(spark, "persons"))


def person_spend_report(spark: SparkSession, tables: str) -> DataFrame:
    """Visits and money spent per person and currency, over all numbers the person is registered under."""
    people = people_across_contacts_and_leads(spark, tables).where("record like 'C%'")
    number = without_leading_zeros(F.substr("record", F.lit(2)))
    owners = people.select(number.alias("number"), "person").where("number is not null").groupBy("number").agg(F.min("person").alias("person"))
    visits = corrected_visits(load(spark, tables, "visits"), load(spark, tables, "places"))
    return visits.join(owners, F.col("contact_number") == F.col("number")).groupBy("person", "currency").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("visited_at").alias("first_visit"),
        F.max("visited_at").alias("last_visit"),
        F.sum("spend").cast("decimal(28,2)").alias("total_spend"),
    )


_PEOPLE_SQL = PEOPLE_ACROSS_CONTACTS_AND_LEADS_SQL.strip().rpartition("SELECT record, min(other)")
_PEOPLE_SQL = f"{_PEOPLE_SQL[0].rstrip()}, people_found AS (SELECT record, min(other){_PEOPLE_SQL[2]})"

PERSON_MASTER_TABLE_SQL = _PEOPLE_SQL + """
, source_rows AS (
    SELECT DISTINCT * FROM (SELECT 'C' || id AS record, * FROM contacts WHERE id IS NOT NULL)
), lead_rows AS (
    SELECT DISTINCT * FROM (SELECT 'L' || lead_ref AS record, * FROM leads)
), held AS (
    SELECT record, unnest([{'name': 'full_name', 'value': full_name}, {'name': 'city', 'value': city},
        {'name': 'email', 'value': email}, {'name': 'phone', 'value': phone}], recursive := true) FROM source_rows
    UNION ALL SELECT record, unnest([{'name': 'full_name', 'value': name}, {'name': 'city', 'value': town},
        {'name': 'email', 'value': email_address}, {'name': 'phone', 'value': phone_number}], recursive := true) FROM lead_rows
), votes AS (
    SELECT person, name, nullif(CASE name WHEN 'email' THEN lower(trim(value, ' '))
        WHEN 'phone' THEN regexp_replace(value, '[^0-9]', '', 'g')
        ELSE regexp_replace(trim(nfc_normalize(value), ' '), ' +', ' ', 'g') END, '') AS value, count(*) AS n
    FROM held JOIN people_found USING (record) GROUP BY ALL
), best AS (
    SELECT person, name, arg_min(value, (-n, value)) AS value FROM votes WHERE value IS NOT NULL GROUP BY ALL
)
SELECT p.person, records, max(value) FILTER (name = 'full_name') AS full_name, max(value) FILTER (name = 'city') AS city,
    max(value) FILTER (name = 'email') AS email, max(value) FILTER (name = 'phone') AS phone
FROM (SELECT DISTINCT person, records FROM people_found) p LEFT JOIN best b ON p.person = b.person GROUP BY ALL
"""

PERSON_SPEND_REPORT_SQL = _PEOPLE_SQL + CORRECTED_VISITS_SQL.replace("WITH ", ", ", 1) + """
, owners AS (
    SELECT ltrim(trim(record[2:], ' '), '0') AS number, min(person) AS person FROM people_found
    WHERE record LIKE 'C%' GROUP BY ALL HAVING number <> ''
)
SELECT person, currency, count(*) AS visits, min(visited_at) AS first_visit, max(visited_at) AS last_visit,
    CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend
FROM corrected JOIN owners ON contact_number = number GROUP BY ALL
"""
