"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.texts import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each node `u` with the smallest of itself and its partners."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("of"), F.least("u", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b) but the roots themselves.

    The root is the smallest node that can be reached. Every round hangs each
    node's larger partners, then its smaller ones, onto its smallest partner
    (large-star and small-star), until only stars are left. A round is joins and
    aggregates over the links, so a node with millions of links is no
    bottleneck, and nothing but three numbers reaches the driver. Self-links and
    links with a null are ignored; repeated links count once.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = now.union(now.select("v", "u"))
        large = (both.join(_nearest(both), F.col("u") == F.col("of")).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = large.join(_nearest(large), F.col("u") == F.col("of"))
        now = stored(small.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct(), "links")
