"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.tables import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """The component of every end of a link, as columns `node` and `component`.

    `links` has columns `a` and `b` of one type that can be ordered; links to itself and
    repeated links do no harm. A component is named by its smallest node.
    Alternating large-star and small-star steps (Kiveris et al., 2014) hang
    every node under its smallest known neighbour until nothing changes, which
    one round finds out if the links have that form already. Each step is a
    partial aggregate and a join, so a node with very many links is never
    gathered in one task.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(down.where("a <> b").distinct(), "links")
    state = _state(links)
    while state[0]:
        near = _both_ways(links)
        least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b")))
        links = saved(small.where("a <> b").distinct(), "links")
        state, before = _state(links), state
        if state == before:
            break
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
