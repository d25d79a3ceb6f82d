"""Connected components of links between rows, by alternating stars.

Each round joins every node's neighbours to the smallest of them, first for the
larger neighbours, then for the smaller ones; the links end as one star per
component around its smallest node.  A round is a map-side minimum per node and
a join, in which all links of one node meet, as two numbers each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node that is not the smallest of its component.

    ``links`` has two columns of ids in any order; repeated links, loops and
    links with a null end change nothing.
    """
    one, other = links.columns
    links = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
    links = stored(links.where("a > b").distinct(), "links")
    before, now = None, _state(links)
    while now[0] and now != before:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(inner.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
