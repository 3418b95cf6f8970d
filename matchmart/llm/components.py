"""Connected components of a large graph held as a DataFrame of links.

Alternates two steps until nothing changes: every node links its larger neighbours to its
smallest one, then its smaller neighbours to the smallest of them. Long chains shrink by
a constant factor a round. All steps are aggregates with map-side combining and inner
joins, which adaptive execution can split for a node with very many links. Each round is
written to the shared checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.sources.stage import stage


def _pointed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node; links to itself are dropped."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    large = (both.join(least, "a").where("b > a")
             .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
    large = _pointed(large)
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _pointed(small.union(least))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns; returns (node, root) for every node with a link.

    ``root`` is the smallest node that can be reached; a root itself is listed too.
    """
    first, second = links.columns
    links = stage(_pointed(links.select(F.col(first).alias("a"), F.col(second).alias("b"))),
                  "links")
    state = _state(links)
    while state[0]:
        links = stage(_round(links), "links")
        before, state = state, _state(links)
        if state == before:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(links.select(F.col("b"), F.col("b")).distinct())
