"""Visits along time: figures as they stood, the place before, and numbers seen in two cities at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tablewright.operators.ranges import last_before, place_on_axis, range_join
from tablewright.plans.preparation import CORRECTED_VISITS_SQL, corrected_visits, read_amount
from tablewright.plans.tables import load

HOUR = 3_600_000_000


def _month(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def monthly_spend_at_close(spark: SparkSession, tables: str) -> DataFrame:
    """Visits and money spent per month and currency, as known at the month's end and as known now.

    Late records and corrections received after a month make the difference.
    """
    visits = load(spark, tables, "visits").where("visited_at is not null or received_at is not null")
    others = [c for c in visits.columns if c not in ("visit_id", "received_at")]
    months = visits.where("visited_at is not null").select(F.col("visit_id").alias("of_visit"), _month("visited_at").alias("month")).distinct()
    known = visits.join(months, F.col("visit_id") == F.col("of_visit")).where(
        F.col("received_at") < F.add_months("month", 1).cast("timestamp_ntz")
    )
    at_close = known.groupBy("visit_id", "month").agg(F.max(F.struct("received_at", *others)).alias("last"))
    at_close = at_close.where(_month("last.visited_at") == F.col("month"))
    at_close = at_close.select("month", "last.currency", read_amount(F.col("last.spend")).alias("spend"), F.lit(False).alias("final"))
    final = corrected_visits(visits, load(spark, tables, "places")).where("visited_at is not null")
    final = final.select(_month("visited_at").alias("month"), "currency", "spend", F.lit(True).alias("final"))

    def figures(chosen: Column, name: str) -> list[Column]:
        total = F.coalesce(F.sum(F.when(chosen, F.col("spend"))), F.lit(0))
        return [F.count_if(chosen).alias(f"visits_{name}"), total.cast("decimal(28,2)").alias(f"spend_{name}")]

    return at_close.unionByName(final).groupBy("month", "currency").agg(
        *figures(~F.col("final"), "at_close"), *figures(F.col("final"), "final")
    )


MONTHLY_SPEND_AT_CLOSE_SQL = CORRECTED_VISITS_SQL + """
, months AS (
    SELECT DISTINCT visit_id, date_trunc('month', visited_at) AS month FROM visits WHERE visited_at IS NOT NULL
), at_close AS (
    SELECT month, v.*, row_number() OVER (PARTITION BY visit_id, month ORDER BY received_at DESC, id DESC NULLS LAST,
        place DESC NULLS LAST, spend DESC NULLS LAST, currency DESC NULLS LAST, visited_at DESC NULLS LAST,
        channel DESC NULLS LAST) AS rank
    FROM visits v JOIN months USING (visit_id) WHERE received_at < month + INTERVAL 1 MONTH
), every AS (
    SELECT CAST(month AS DATE) AS month, currency, false AS final,
        CASE WHEN regexp_full_match(trim(spend, ' '), '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\\.[0-9]{1,2})?')
            THEN TRY_CAST(replace(trim(spend, ' '), ',', '') AS DECIMAL(18,2)) END AS spend
    FROM at_close WHERE rank = 1 AND date_trunc('month', visited_at) = month
    UNION ALL SELECT CAST(date_trunc('month', visited_at) AS DATE), currency, true, spend FROM corrected WHERE visited_at IS NOT NULL
)
SELECT month, currency, count(*) FILTER (NOT final) AS visits_at_close,
    CAST(coalesce(sum(spend) FILTER (NOT final), 0) AS DECIMAL(28,2)) AS spend_at_close,
    count(*) FILTER (final) AS visits_final, CAST(coalesce(sum(spend) FILTER (final), 0) AS DECIMAL(28,2)) AS spend_final
FROM every GROUP BY ALL
"""


def online_visits_last_place(spark: SparkSession, tables: str) -> DataFrame:
    """Each online visit with the place that the same contact had visited last before it."""
    visits = corrected_visits(load(spark, tables, "visits"), load(spark, tables, "places"))
    online = visits.where("channel = 'online'").select("visit_id", "contact_number", "visited_at")
    stores = visits.where("channel = 'store' and place_code is not null")
    found = last_before(online, stores, ["contact_number"], "visited_at", ["place_code"], order=["visit_id"])
    return found.select(
        "visit_id", "contact_number", "visited_at",
        F.col("last.place_code").alias("last_place"), F.col("last.visited_at").alias("last_visited_at"),
    )


ONLINE_VISITS_LAST_PLACE_SQL = CORRECTED_VISITS_SQL + """
SELECT o.visit_id, o.contact_number, o.visited_at,
    arg_max(s.place_code, (s.visited_at, s.visit_id)) AS last_place, max(s.visited_at) AS last_visited_at
FROM corrected o LEFT JOIN corrected s ON s.channel = 'store' AND s.place_code IS NOT NULL
    AND s.contact_number = o.contact_number AND s.visited_at < o.visited_at
WHERE o.channel = 'online' GROUP BY ALL
"""


def contact_in_two_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Visits whose contact number was also seen in another city at most an hour before or after.

    Each visit is counted in its own hour and shown to the hours beside it, so a
    busy contact number is sorted hour by hour.
    """
    visits = corrected_visits(load(spark, tables, "visits"), load(spark, tables, "places"))
    visits = visits.where("contact_number is not null and visited_at is not null and city is not null")
    at = place_on_axis(F.col("visited_at"), TimestampNTZType())
    timed = visits.select("visit_id", "contact_number", "visited_at", "city", at.alias("at"))
    hour = F.floor(F.col("at") / HOUR)
    shown = timed.withColumn("near", F.explode(F.array(hour - 1, hour, hour + 1)))

    def within_an_hour(*same: str) -> Column:
        return F.count(F.lit(1)).over(Window.partitionBy(*same).orderBy("at").rangeBetween(-HOUR, HOUR))

    others = within_an_hour("contact_number", "near") - within_an_hour("contact_number", "near", "city")
    counted = shown.withColumn("conflicts", others).where((F.col("near") == hour) & (F.col("conflicts") > 0))
    return counted.select("visit_id", "contact_number", "visited_at", "city", "conflicts")


CONTACT_IN_TWO_CITIES_SQL = CORRECTED_VISITS_SQL + """
SELECT a.visit_id, a.contact_number, a.visited_at, a.city, count(*) AS conflicts
FROM corrected a JOIN corrected b ON a.contact_number = b.contact_number AND a.city <> b.city
    AND b.visited_at BETWEEN a.visited_at - INTERVAL 1 HOUR AND a.visited_at + INTERVAL 1 HOUR
GROUP BY ALL
"""


def visits_received_before_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """How many visit records had come in during the week before each upload.

    An upload of visits after a busy week likely repeats records that are known.
    """
    uploads = load(spark, tables, "uploads").withColumn("week_before", F.expr("uploaded_at - INTERVAL 7 DAYS"))
    visits = load(spark, tables, "visits").select("received_at")
    near = range_join(visits, uploads, "received_at", "week_before", "uploaded_at", [], ["upload_id"])
    counts = near.groupBy("t2_upload_id").agg(F.count(F.lit(1)).alias("n"))
    return uploads.join(counts, F.col("upload_id") == F.col("t2_upload_id"), "left").select(
        "upload_id", "kind", "uploaded_at", F.coalesce("n", F.lit(0)).alias("visits_received")
    )


VISITS_RECEIVED_BEFORE_UPLOADS_SQL = """
SELECT upload_id, kind, uploaded_at, count(received_at) AS visits_received
FROM uploads LEFT JOIN visits ON received_at BETWEEN uploaded_at - INTERVAL 7 DAY AND uploaded_at GROUP BY ALL
"""
