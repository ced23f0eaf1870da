"""Bag helpers: tables as distinct rows with a multiplicity.

Collapsing identical rows into `(row, copies)` before any shuffle is the
cheapest way to handle heavy repetition: Spark aggregates partially on the
map side, so a row repeated a billion times crosses the network once per
task. `replicate_rows` turns multiplicities back into rows and spreads the
copies of a heavily repeated row over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col, fresh_name, require_groupable

# Copies of one row generated by a single task before the work is split.
CHUNK_ROWS = 100_000


def count_copies(df: DataFrame, name: str | None = None) -> tuple[DataFrame, str]:
    """Distinct rows of `df` with a column counting their copies."""
    require_groupable(df, df.columns)
    n = name or fresh_name(df, "copies")
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(n)), n


def replicate_rows(
    df: DataFrame, count: str, chunk: int | None = None, index: str | None = None
) -> DataFrame:
    """Emit each row `count` times and drop the count column.

    With `index`, each copy also carries its number 1..count in that column.

    Rows with a positive count are cut into pieces of at most `chunk` copies
    and shuffled by piece number and content before the pieces are expanded,
    so the copies of a row repeated a billion times are written by many
    tasks, about `chunk` per piece. Only rows that have copies are shuffled,
    and the input is evaluated once.
    """
    chunk = chunk or CHUNK_ROWS
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = [col(c) for c in df.columns if c != count]
    n = col(count)
    piece = fresh_name(df, "piece")
    size = fresh_name(df, "piece_size")
    pieces = (
        df.where(n > 0)
        .select(
            *keep,
            n.alias(size),
            F.explode(F.sequence(F.lit(0), F.ceil(n / F.lit(chunk)).cast("long") - 1)).alias(piece),
        )
        .withColumn(size, F.least(F.lit(chunk).cast("long"), col(size) - col(piece) * F.lit(chunk)))
    )
    # An explicit partition count keeps adaptive execution from merging the
    # piece rows, which are small, back into one task.
    spread = pieces.repartition(parts, col(piece), F.xxhash64(*keep) if keep else col(piece))
    copy = fresh_name(df, "copy")
    out = spread.select(
        *keep, col(piece), F.explode(F.sequence(F.lit(1), col(size).cast("int"))).alias(copy)
    )
    if index is not None:
        out = out.withColumn(index, col(piece) * F.lit(chunk) + col(copy))
    return out.drop(piece, copy)
