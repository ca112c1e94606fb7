"""Mixing the sources of a corpus to target weights, dealt over output shards.

Each source's documents, in a seeded random order, form a line of words that is
repeated as often as the target needs. The line is cut into blocks, and a
source's target is an exact quota of blocks. A splitting tree then halves the
output shards again and again and draws from the multivariate hypergeometric
distribution how many blocks of each source go either way, so every shard gets
the mix that a random deal would give it, in equal numbers of blocks. Each shard
takes its own blocks from a permuted order and shuffles their documents.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.running import running_start
from panelspark.llm.texts import WORD_PATTERN, read, stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SHARDS = 64
#: Words in one file of a shard, about; a larger shard is several files.
FILE_WORDS = 50_000_000
#: Slices of a source's line, each sorted in one task.
SLICES = 4096
#: Blocks that the whole mix has per shard, about.
BLOCKS_PER_SHARD = 256
SEED = 17


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each source: the whole size shared by weight, none above `repeats` times its own.

    What a full source can't take is shared among the others by weight.
    """
    full: set[int] = set()
    while True:
        left = sum(sizes) - sum(repeats * sizes[i] for i in full)
        open_ = sum(w for i, w in enumerate(weights) if i not in full)
        want = [repeats * s if i in full else left * weights[i] / open_ for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in full and want[i] > repeats * s}
        if not above:
            return [float(w) for w in want]
        full |= above


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per shard (row) and source (column); columns add up to `quotas`, rows differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    # the left half's share of all blocks; what doesn't divide evenly goes to the first shards
    each, over = divmod(int(quotas.sum()), shards)
    taken = rng.multivariate_hypergeometric(quotas, each * left + min(over, left), method="marginals")
    return np.concatenate([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def recipe(sized: DataFrame, shards: int = SHARDS, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """One row per source: its size, target, and which of its blocks each shard takes.

    `sized` has source and _words. The driver holds this table only, a row per
    source. Shard k takes the blocks whose permuted number is at or above
    first[k] and below the next shard's.
    """
    found = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("_words").alias("size")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = [found[s] for s in names]
    want = targets(sizes, [weights[i % len(weights)] for i in range(len(names))])
    block = max(1, sum(sizes) // (shards * BLOCKS_PER_SHARD))
    quotas = np.array([math.ceil(t / block) for t in want], np.int64)
    rows = []
    if names:
        dealt = split_quotas(quotas, shards, np.random.default_rng(seed))
        first = np.cumsum(dealt, axis=0) - dealt
        for i, name in enumerate(names):
            quota = max(1, int(quotas[i]))
            stride = next(x for x in range(int(quota * 0.618) + 1, 2 * quota + 2) if math.gcd(x, quota) == 1)
            rows.append((name, sizes[i], want[i], block, quota, stride, first[:, i].tolist()))
    return sized.sparkSession.createDataFrame(
        rows, "_source string, source_size long, target double, _block long, _quota long, _stride long, _first array<long>")


def measured(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the size in words and the place in the random order, which a row's own content decides."""
    return docs.withColumn("_words", n_words(F.col("text"))).withColumn(
        "_order", F.xxhash64(F.lit(seed), "doc_id", "text"))


def placed(rows: DataFrame, plan: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add source_size, target and `_shards`: the shard of each copy that the mix takes of a measured row.

    A document belongs to the block that its middle lies in, and is taken if
    that lies before the target, so a source misses its target by half a
    document at most.
    """
    line = running_start(rows, ["source"], "_order", F.col("_words"), "_start", SLICES).join(
        plan, F.col("source").eqNullSafe(F.col("_source")))
    middles = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)),
                          lambda r: F.col("_start") + F.col("_words") / 2 + r * F.col("source_size"))
    shard_at = lambda middle: F.size(F.filter("_first", lambda first: first <= (
        F.floor(middle / F.col("_block")) * F.col("_stride")) % F.col("_quota"))) - 1
    return line.withColumn("_shards", F.transform(F.filter(middles, lambda m: m < F.col("target")), shard_at))


def mix(docs: DataFrame, shards: int = SHARDS, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of `docs` as often as the mix takes them, dealt over shards and shuffled.

    A shard is one partition, or several in a row if it is large; its documents
    lie in random order over all of them.

    `docs` has doc_id, text and source; all columns return as they were. Null is
    a source like any other, the last in order. Null and empty texts have no
    words, so taking them or not doesn't change the mix. Repeated rows are
    documents of their own. The same rows give the same mix in every run.
    """
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"], docs["text"], docs["source"])
    rows = measured(whole, seed).drop("doc_id", "text")
    plan = recipe(rows, shards, weights, seed)
    files = 1 + int(plan.agg(F.sum("source_size")).first()[0] or 0) // (shards * FILE_WORDS)
    copies = placed(rows, plan).select("doc", "_order", F.posexplode("_shards").alias("copy", "shard"))
    turn = F.xxhash64("_order", "copy")
    file = F.least(F.floor((turn / F.lit(2.0**64) + 0.5) * files).cast("int"), F.lit(files - 1))
    return copies.repartitionById(shards * files, F.col("shard") * files + file).sortWithinPartitions(turn).select("doc.*")


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: for every document, its source's size and target and the words that the mix takes of it."""
    rows = stored(measured(read(spark, base_dir, "documents")).select("doc_id", "source", "_words", "_order"), "mixture_sizes")
    return placed(rows, recipe(rows)).select(
        "doc_id", F.col("_words").alias("size"), "source_size", "target",
        (F.size("_shards") * F.col("_words")).alias("taken"), F.col("_shards").alias("shards"))
