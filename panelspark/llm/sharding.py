"""Placing rows on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the row's key and its own name,
divided by its weight, and the smallest draw wins. A child's draw depends on no
other child: when a weight changes, rows move only between the subtrees below
the changed node's parent and that node. A shard that is added on its own opens
a region of its own, so rows only move into it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.running import running_start
from panelspark.llm.texts import read

SHARDS = 16

#: Region -> rack -> shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int = SHARDS, regions: int = 4, racks: int = 2) -> Tree:
    """Shards 0.. of weight 1, dealt over regions and their racks."""
    tree: Tree = {}
    for s in range(shards):
        tree.setdefault(f"region {s % regions}", {}).setdefault(f"rack {s // regions % racks}", {})[s] = 1.0
    return tree


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region."""
    new = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region of {new}": {"rack 0": {new: weight}}}


def weight_of(node: dict | float) -> float:
    return sum(map(weight_of, node.values())) if isinstance(node, dict) else node


def descend(key: Column, node: dict, path: str = "") -> Column:
    """The shard below `node` that `key` falls to. Children without weight get nothing."""
    children = [(name, child) for name, child in node.items() if weight_of(child) > 0]
    if not children:
        raise ValueError(f"no weight below {path or 'the root'}")
    below = [descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name)
             for name, child in children]
    if len(children) == 1:
        return below[0]
    # 52 bits of the hash as a number between 0 and 1; -ln of it, over the weight, is an exponential draw
    unit = lambda name: (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 12) + F.lit(0.5)) / F.lit(2.0**52)
    draws = [F.struct((-F.log(unit(name)) / F.lit(weight_of(child))).alias("draw"), F.lit(i).alias("child"))
             for i, (name, child) in enumerate(children)]
    follow = lambda won: reduce(lambda rest, i: F.when(won == i, below[i]).otherwise(rest), range(1, len(below)), below[0])
    # through a one-entry array, so that the draws are made once however often the winner is looked at
    return F.transform(F.array(F.least(*draws)["child"]), follow)[0]


def place(df: DataFrame, key: str, tree: Tree, into: str = "shard") -> DataFrame:
    """Add the shard of every row, which only `key` and the tree decide.

    Rows with equal keys, null included, share a shard. A column named `into` is
    replaced.
    """
    return df.withColumn(into, descend(F.col(key), tree).cast("int"))


def place_with_slots(df: DataFrame, key: str, tree: Tree) -> DataFrame:
    """Add `shard` and `slot`, a gapless number from 0 within the shard."""
    placed = place(df, key, tree).withColumn("_order", F.xxhash64(F.col(key)))
    return running_start(placed, ["shard"], "_order", F.lit(1), "slot").drop("_order")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: size, checksum, shard and slot of every document, and its shard after one more is added."""
    tree = even_tree()
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = place_with_slots(docs, "doc_id", tree)
    return place(placed, "doc_id", grown(tree), "grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
