"""Which rows have a key that another table lists, without moving most rows.

A join on a key shuffles both tables whole, which is dear where rows are wide and
few of them match. Here the listed keys are hashed into a bitmap of fixed size that
every task gets. A row whose bit is not set has no listed key and stays where it
is. Only the others, the matches and a few more, need the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col, fresh_name

#: Bits of the whole bitmap, 8 MB. More keys than that make it useless, never wrong.
BITS = 1 << 26


def _bit(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*map(col, columns)), F.lit(BITS)) + 1


def rows_maybe_listed(df: DataFrame, key: Sequence[str], listed: DataFrame, name: str) -> DataFrame:
    """Add the boolean column `name`: false if the row's `key` is surely not in `listed`.

    `listed` has the key's columns alone, in the same order and of the same types.
    Equal nulls count as equal.
    """
    part, bits = fresh_name(df, "bitmap_part"), fresh_name(df, "bitmap_bits")
    bit = _bit(listed.columns)
    bitmap = listed.groupBy(F.bitmap_bucket_number(bit).alias(part)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias(bits)
    )
    place = F.bitmap_bit_position(_bit(key))
    byte = F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), (place % 8).cast("int")) == 1
    return (
        df.join(F.broadcast(bitmap), F.bitmap_bucket_number(_bit(key)) == F.col(part), "left")
        .withColumn(name, F.coalesce(is_set, F.lit(False)))
        .drop(part, bits)
    )


def rows_not_listed(df: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """The rows of `df` whose `key` is not in `listed`, a table of that column alone.

    Both tables are read twice and should be saved ones.
    """
    maybe = fresh_name(df, "maybe_listed")
    marked = rows_maybe_listed(df, [key], listed, maybe)
    kept = marked.where(F.col(maybe)).join(listed, key, "left_anti").select(*map(col, df.columns))
    return marked.where(~F.col(maybe)).drop(maybe).unionByName(kept)
