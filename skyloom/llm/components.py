"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.llm.store import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id it can reach.

    Alternates two steps until nothing changes: every node ties its larger neighbours, then its smaller
    ones, to the smallest node it knows. That takes few rounds even for long chains, and no node's
    neighbours are ever gathered in one place.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, _state(edges)
    while before != now:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = written(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, now = now, _state(edges)
    ends = edges.groupBy("a").agg(F.min("b").alias("component"))
    return ends.select(F.col("a").alias("id"), "component").union(ends.select("component", "component").distinct())
