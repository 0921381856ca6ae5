"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourwise.sources.sinks import written


def _to_least(links: DataFrame) -> DataFrame:
    """Per left node its least right neighbour; reduced before the shuffle, so that a hub stays small."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a`` and ``b``) with the least node it is connected to.

    Returns ``node`` and ``component`` for the nodes that have a link and aren't the least themselves.
    Each round links the larger neighbours of every node to its least one, then the smaller ones; the
    rounds grow with the logarithm of the number of nodes. Each is written to the shared folder. Joins are inner, so that
    adaptive execution can split the partition of a hub. Null ends and loops are ignored.
    """
    now = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a is not null and b is not null and a <> b").distinct(), "links")
    sum_of = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = sum_of(now)
    while True:
        both = now.union(now.select("b", "a"))
        large = (both.join(_to_least(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = (large.join(_to_least(large), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct())
        now = written(small, "links")
        after = sum_of(now)
        if after == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
