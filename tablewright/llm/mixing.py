"""Mix sources to target sizes by entropy balancing.

Each document gets a rate, how often it is expected in the mix. The rates stay
as close as possible to 1, in relative entropy, while each source's words add
up to its target and no rate exceeds `most`. A document's entropy counts as
much as its words plus the mean of its source, so that long documents don't
vanish from a source that shrinks. The solution is an exponential tilt
`min(most, exp(tilt * x))` with `x = words / (words + mean)`; the tilt of each
source solves a convex dual problem of one unknown. Newton steps for all sources
run together, each step one aggregate over the counts of documents by source
and size, with bisection where a step would leave the bracket.

Rates become whole copies by a draw that depends on the document alone. What a source
then misses or has too much is made up by one copy more or less of as many of
its documents as that takes.

So a rule for each source and a short list of exceptions say how often any document
is taken. `balance_sources` finds both from the sizes alone, and `take_copies`
applies them to whole documents, which stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.llm.running import running_total
from tablewright.plans.tables import load, saved

NEWTON_STEPS = 40
CLOSE = 1e-6
NEAR_TARGET = 5e-4


def mixing_columns(id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> list[Column]:
    """What a document's copies follow from: `source`, `size` in words between white
    space, a `draw` in [0, 1) that follows from id and text, and its number `row`.

    The number is the same in every scan of a saved table."""
    text = F.coalesce(col(text_col), F.lit(""))
    return [
        col(source_col).alias("source"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        (F.shiftrightunsigned(F.xxhash64(col(id_col), text), 11) / F.lit(float(1 << 53))).alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    ]


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row of `docs`: `id` and the `mixing_columns`."""
    return saved(docs.select(col(id_col).alias("id"), *mixing_columns(id_col, text_col, source_col)), "mix-sizes")


def shared_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Share the words of all documents among the sources by weight.

    Sources take the `weights` in turn by code point, null last. No target
    exceeds `most` times its source's size; what is over goes to the others by
    weight. Returns `source`, `source_size` and `target`.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = saved(
        sources.withColumn("weight", F.element_at(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)),
        "mix-sources",
    )
    # Sources reach their limits in the order of limit by weight. With each one set aside the level of the
    # others rises, until it would set aside one that stays below its limit.
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    return (
        sources.withColumn("level", (total - before) / left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))
    )


def _rate(tilt: Column, x: Column, most: float) -> Column:
    return F.when(tilt * x >= math.log(most), F.lit(float(most))).otherwise(F.exp(tilt * x))


def balancing_tilts(sized: DataFrame, targets: DataFrame, most: float = 3.0) -> DataFrame:
    """The tilt of each source: `targets` with `number`, `mean` and `tilt` added."""
    counts = sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents"))
    counts = saved(counts, "mix-counts")
    x = F.col("size") / (F.col("size") + F.col("mean"))
    means = counts.groupBy(F.col("source").alias("s")).agg(
        (F.sum(F.col("size") * F.col("documents")) / F.sum("documents")).alias("mean"), F.min("size").alias("least")
    )
    least = F.col("least") / (F.col("least") + F.col("mean"))
    state = saved(
        targets.join(means, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("low", F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) / least) - CLOSE)
        .withColumn("high", F.log(F.lit(most)) / least + CLOSE)
        .withColumn("tilt", F.lit(0.0))
        .drop("s", "least"),
        "mix-tilts",
    )
    words = F.col("documents") * F.col("size") * _rate(F.col("tilt"), x, most)
    slope = F.when(F.col("tilt") * x < F.log(F.lit(most)), words * x).otherwise(0.0)
    for _ in range(NEWTON_STEPS):
        sums = (
            counts.withColumnRenamed("source", "s")
            .join(state, F.col("source").eqNullSafe(F.col("s")))
            .groupBy("source")
            .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"), *[F.first(c).alias(c) for c in state.columns[1:]])
        )
        over = F.col("words") - F.col("target")
        step = F.col("tilt") - over / F.nullif("slope", F.lit(0.0))
        middle = (F.col("low") + F.col("high")) / 2
        done = F.abs(over) <= CLOSE * F.col("target")
        state = saved(
            sums.withColumn("low", F.when(over < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(over > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("open", ~done)
            .withColumn(
                "tilt",
                F.when(done, F.col("tilt")).when((step > F.col("low")) & (step < F.col("high")), step).otherwise(middle),
            )
            .select(*[c for c in state.columns if c != "open"], "open"),
            "mix-tilts",
        )
        if not state.agg(F.max("open")).first()[0]:
            break
    return state.drop("low", "high", "open")


def mix_documents(sized: DataFrame, targets: DataFrame, most: int = 3) -> DataFrame:
    """Decide how many copies of each document the mix takes, from 0 to `most`.

    `sized` comes from `sized_documents`; `targets` has `source`,
    `source_size` and `target` in words. Returns the columns of `sized` with
    `source_size`, `target` and `copies`. Documents without words take no part
    in the balance and stay as they are, with one copy. The same rows give the
    same copies on every run.
    """
    return take_copies(sized, *balance_sources(sized, targets, most), most)


def balance_sources(sized: DataFrame, targets: DataFrame, most: int = 3) -> tuple[DataFrame, DataFrame]:
    """The rule of each source and the exceptions to it, for `take_copies`.

    The exceptions are the few documents, by `row`, that get a copy more or less
    so that their source meets its target.
    """
    tilts = balancing_tilts(sized, targets, most).select(F.col("source").alias("s"), "mean", "tilt")
    goals = saved(targets, "mix-targets").withColumnRenamed("source", "rule_source")
    rules = goals.join(tilts, F.col("rule_source").eqNullSafe(F.col("s")), "left").drop("s")
    rules = saved(rules, "mix-rules")
    drawn = saved(_drawn(sized, rules, most), "mix-drawn")
    sums = drawn.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("short"))
    short = saved(sums.withColumnRenamed("source", "s"), "mix-short")
    changes = None
    while True:
        rows = drawn if changes is None else _changed(drawn, _summed(changes))
        picks = _closing_changes(rows, short, most)
        changed = picks.select("changed", "change")
        changes = changed if changes is None else changes.unionByName(changed)
        if picks.isEmpty():
            break
        made = picks.groupBy(F.col("s").alias("p")).agg(F.sum(F.col("change") * F.col("size")).alias("made"))
        short = saved(
            short.join(made, F.col("s").eqNullSafe(F.col("p")), "left").select(
                "s", (F.col("short") - F.coalesce("made", F.lit(0))).alias("short")
            ),
            "mix-short",
        )
    return rules, saved(_summed(changes), "mix-changes")


def take_copies(docs: DataFrame, rules: DataFrame, changes: DataFrame, most: int = 3) -> DataFrame:
    """Add `source_size`, `target` and `copies` to documents that have the `mixing_columns`.

    Both other tables are small beside the documents and go to every task, so
    that wide documents need no shuffle.
    """
    return _changed(_drawn(docs, rules, most), changes)


def _drawn(docs: DataFrame, rules: DataFrame, most: int) -> DataFrame:
    x = F.col("size") / (F.col("size") + F.col("mean"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(_rate(F.col("tilt"), x, most) + F.col("draw")))
    return (
        docs.join(F.broadcast(rules), F.col("source").eqNullSafe(F.col("rule_source")))
        .withColumn("copies", F.least(copies, F.lit(most)).cast("long"))
        .drop("rule_source", "mean", "tilt")
    )


def _closing_changes(rows: DataFrame, short: DataFrame, most: int) -> DataFrame:
    """Documents that get one copy more or less so that each source comes closer to its target.

    Documents are taken in an order given by a hash until the gap is closed.
    Those that are small beside the target come first; larger ones take part
    only where all smaller ones together don't close the gap. Every call that
    returns rows makes their sources' gaps smaller.
    """
    gap, near = F.abs("short"), F.col("target") * NEAR_TARGET
    room = F.when(F.col("short") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    fitting = saved(
        rows.join(F.broadcast(short), F.col("source").eqNullSafe(F.col("s")))
        .where((gap > near) & (F.col("size") > 0) & (F.col("size") <= gap * 1.5) & room)
        .select(
            "s",
            F.xxhash64("s").alias("source_key"),
            F.col("row").alias("changed"),
            F.signum("short").cast("long").alias("change"),
            "size",
            gap.alias("gap"),
            F.greatest(F.lit(0), F.ceil(F.log2(F.col("size") / F.greatest(near, F.lit(1.0))))).cast("int").alias("magnitude"),
            F.xxhash64("draw").alias("place"),
        ),
        "mix-fitting",
    )
    smaller = Window.partitionBy("key").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    levels = fitting.groupBy(F.col("source_key").alias("key"), F.col("magnitude").alias("level"), F.col("gap").alias("open")).agg(
        F.sum("size").alias("held")
    )
    needed = levels.withColumn("held", F.coalesce(F.sum("held").over(smaller), F.lit(0))).where(F.col("held") < F.col("open"))
    same = (F.col("source_key") == F.col("key")) & (F.col("magnitude") == F.col("level"))
    taking = saved(fitting.join(F.broadcast(needed.select("key", "level")), same, "left_semi"), "mix-taking")
    queued = running_total(taking, "size", "place", "changed", ["source_key"])
    closer = F.col("size") < (F.col("gap") - F.col("before")) * 2
    return saved(queued.where(closer).select("s", "changed", "change", "size"), "mix-repairs")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("changed").agg(F.sum("change").alias("change"))


def _changed(drawn: DataFrame, changes: DataFrame) -> DataFrame:
    rows = drawn.join(changes, F.col("row") == F.col("changed"), "left")
    return rows.withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("changed", "change")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All `documents` mixed so that their sources weigh 5, 2 and 1 in turn."""
    sized = sized_documents(load(spark, tables_dir, "documents"))
    mixed = mix_documents(sized, shared_targets(sized))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
