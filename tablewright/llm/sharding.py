"""Balanced shards that keep linked documents together.

Documents with equal texts are linked, and a group of linked documents moves as
one. Large groups are placed first, one by one, where there is most room; only a
group for which no shard has room is cut. The copies of other groups start on
shards given by a hash; then, in rounds, each group moves to the shard where
most of its bytes lie, as long as that shard's quota lasts. Those turned away try
the next of their copies' shards in the next round, and at last any shard.
Documents without links fill the shards up to equal sizes.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.llm.running import running_total
from tablewright.plans.tables import load, saved

#: Groups and single rows larger than this part of a shard are placed one by one
#: on the driver; there can be at most this many of them per shard.
LARGE_PER_SHARD = 64


def _shard_at(position: Column, ends: list[int]) -> Column:
    """The first shard whose end lies beyond `position`; the last one takes what is left."""
    passed = F.filter(F.array(*[F.lit(e).cast("long") for e in ends[:-1]]), lambda end: end <= position)
    return F.size(passed)


def _place(groups: list[tuple[int, int, int]], load_of: dict[int, int], quota: int) -> list[tuple[int, int, int, int]]:
    """Put groups, given as key, copies and bytes, where there is most room, and add them to `load_of`.

    Returns key, first copy, end of copies and shard. A group is cut only where no shard has room for all of it.
    """
    homes = []
    for key, copies, size in groups:
        each, first = -(-size // copies), 0
        while first < copies:
            shard = min(load_of, key=lambda s: (load_of[s], s))
            last = min(copies, first + max(1, (quota - load_of[shard]) // each))
            load_of[shard] += (last - first) * each
            homes.append((key, first, last, shard))
            first = last
    return homes


def assign_shards(
    docs: DataFrame, shards: int = 24, rounds: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put every row of `docs` on one of `shards` shards of equal bytes.

    A row's size is its text's bytes in UTF-8 plus 8; a missing text has none.
    Returns the id column, `size`, `text_crc32`, `shard` and `slot`, the row's
    place in its shard from 0 without gaps. Shards differ by about one row's
    size. Repeated rows are linked like any equal texts and each get a slot of
    their own; rows without an id are placed by their text. Reruns over the same
    rows give the same shards up to the order of identical rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    text = F.coalesce(col(text_col), F.lit(""))
    nodes = saved(
        docs.select(
            col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            F.xxhash64(col(id_col), text).alias("draw"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-nodes",
    )
    total = nodes.agg(F.sum("size")).first()[0] or 0
    quota = -(-total // shards)

    groups = saved(
        nodes.groupBy("text_key").agg(F.count("*").alias("copies"), F.sum("size").alias("bytes")).where(
            (F.col("copies") > 1) | (F.col("bytes") * LARGE_PER_SHARD > quota)
        ),
        "shard-groups",
    )
    load_of = dict.fromkeys(range(shards), 0)
    is_large = F.col("bytes") * LARGE_PER_SHARD > quota
    homes = _place(groups.where(is_large).orderBy(F.desc("bytes"), "text_key").collect(), load_of, quota)

    small = groups.where(~is_large).select(F.col("text_key").alias("key"), "copies", "bytes")
    start = F.pmod("draw", F.lit(shards)).cast("int").alias("shard")
    members = nodes.join(small.select("key"), F.col("text_key") == F.col("key"))
    seats = saved(members.groupBy("key", start).agg(F.sum("size").alias("seated")), "shard-seats")
    settled = None
    for _ in range(rounds):
        roomy = [s for s in range(shards) if load_of[s] < quota]
        open_seats = seats.where(F.col("shard").isin(roomy))
        if settled is not None:
            open_seats = open_seats.join(settled, "key", "left_anti")
        best = F.max(F.struct("seated", F.xxhash64("key", "shard").alias("tie"), "shard")).alias("best")
        wishes = open_seats.groupBy("key").agg(best).join(small, "key")
        wishes = saved(wishes.select("key", F.col("best.shard").alias("home"), "bytes"), "shard-wishes")
        queued = running_total(wishes, "bytes", "key", "key", ["home"])
        room = F.element_at(F.array(*[F.lit(quota - load_of[s]).cast("long") for s in range(shards)]), F.col("home") + 1)
        taken = saved(queued.where(F.col("before") + F.col("bytes") <= room).select("key", "home", "bytes"), "shard-homes")
        moved = taken.groupBy("home").agg(F.sum("bytes")).collect()
        if not moved:
            break
        for shard, size in moved:
            load_of[shard] += size
        taken = taken.select("key", "home")
        settled = taken if settled is None else settled.unionByName(taken)

    # Groups that none of their copies' shards had room for are laid along the room left in all shards. The few
    # that lie across the end of a shard are placed one by one.
    turned_away = saved(small if settled is None else small.join(settled, "key", "left_anti"), "shard-turned-away")
    ends = list(accumulate(max(0, quota - load_of[s]) for s in range(shards)))
    laid = running_total(turned_away, "bytes", "key", "key").withColumn("home", _shard_at(F.col("before"), ends))
    across = F.col("home") != _shard_at(F.col("before") + F.col("bytes") - 1, ends)
    laid = saved(laid.withColumn("across", across), "shard-laid")
    for shard, size in laid.where(~F.col("across")).groupBy("home").agg(F.sum("bytes")).collect():
        load_of[shard] += size
    whole = laid.where(~F.col("across")).select("key", "home")
    settled = whole if settled is None else settled.unionByName(whole)
    across = laid.where("across").select("key", "copies", "bytes").orderBy(F.desc("bytes"), "key").collect()
    homes += _place(across, load_of, quota)

    # Only groups cut between shards need their copies numbered.
    parts = Counter(key for key, *_ in homes)
    kind = "key long, first long, last long, home int"
    uncut = spark.createDataFrame([h for h in homes if parts[h[0]] == 1], kind).select("key", "home")
    cut = F.broadcast(spark.createDataFrame([h for h in homes if parts[h[0]] > 1], kind))
    placed = nodes.join(F.broadcast(uncut), F.col("text_key") == F.col("key"), "left").drop("key")
    placed = placed.join(settled.select("key", F.col("home").alias("settled")), F.col("text_key") == F.col("key"), "left")
    placed = saved(placed.select("row", "size", "draw", "text_key", F.coalesce("home", "settled").alias("shard")), "shard-placed")
    copies = placed.join(cut.select("key").distinct(), F.col("text_key") == F.col("key"), "left_semi")
    copies = saved(copies.select("row", "draw", "text_key", F.lit(1).cast("long").alias("one")), "shard-copies")
    numbered = running_total(copies, "one", "draw", "row", ["text_key"], "number")
    inside = (F.col("text_key") == F.col("key")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    settled = placed.where("shard is not null").select("row", "shard").unionByName(
        numbered.join(cut, inside).select("row", F.col("home").alias("shard"))
    )
    rest = placed.where("shard is null").join(F.broadcast(cut.select("key").distinct()), F.col("text_key") == F.col("key"), "left_anti")
    rest = saved(rest.select("row", "size", "draw"), "shard-rest")
    free = [max(0, quota - load_of[s]) for s in range(shards)]
    open_bytes = max(1, total - sum(load_of.values()))
    ends = [round(sum(free[: s + 1]) * open_bytes / max(1, sum(free))) for s in range(shards)]
    filled = running_total(rest, "size", "draw", "row").select(
        "row", _shard_at(F.col("before") + F.col("size") / 2, ends).alias("shard")
    )
    where = saved(nodes.join(filled.unionByName(settled), "row").withColumn("one", F.lit(1).cast("long")), "shards")
    return running_total(where, "one", "draw", "row", ["shard"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All `documents` on 24 shards of nearly equal bytes, copies kept together."""
    return assign_shards(load(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
