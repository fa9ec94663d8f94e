"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.llm.staging import stage


# Parts that the links of one node are dealt into.
PARTS = 256


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``m``, the smallest of ``a`` and all its neighbours ``b``.

    A node's links are dealt into parts by their other end. Only one row of each part
    meets the others, so the centre of a large star fills no task of its own.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("m"))
    smallest = (parts.groupBy("a").agg(F.min("m").alias("m"), F.collect_list("part").alias("parts"))
                .select("a", F.explode("parts").alias("part"), F.least("a", "m").alias("m")))
    return dealt.join(smallest, ["a", "part"]).drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of one orderable type, in any direction; repeats and
    links of a node to itself are allowed. Two steps alternate until nothing moves:
    each node hands its larger neighbours to its smallest one, then its smaller
    neighbours and itself. Both shrink every component towards a star in a
    logarithmic number of rounds. Minima are reduced before they are shuffled, and
    each round is written to shared storage. Only a count and a checksum reach the
    driver.
    """
    first, second = links.columns
    edges = stage(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                  .filter("a <> b").distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_smallest(both).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct())
        small = _with_smallest(large)
        edges = stage(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .unionByName(small.select("a", F.col("m").alias("b")))
                      .filter("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
