"""Running totals and gap-free numbers over whole tables, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def running_total(rows: DataFrame, value: str, order: str, tie: str, within: Sequence[str] = (), name: str = "before") -> DataFrame:
    """Add `name`: the sum of `value` over all rows before this one.

    Rows are in the order of the 64-bit hash `order`, then `tie`, separately
    for each combination of the `within` columns. The hash range is cut into
    buckets that grow in number with the table; each bucket is summed by
    itself and starts at the total of the buckets before it. `rows` is read
    three times and should be a saved table.
    """
    bits = max(1, (rows.count() // ROWS_PER_BUCKET).bit_length())
    bucketed = rows.withColumn("bucket", F.shiftright(order, 64 - bits))
    totals = bucketed.groupBy(*within, "bucket").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(c).alias(f"start_{c}") for c in (*within, "bucket")],
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"),
    )
    inside = Window.partitionBy(*within, "bucket").orderBy(order, tie).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(c) == F.col(f"start_{c}") for c in (*within, "bucket")]
    total = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("start")
    joined = bucketed.join(starts, same)
    return joined.withColumn(name, total).drop("bucket", "start", *[f"start_{c}" for c in (*within, "bucket")])
