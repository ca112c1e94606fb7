"""Reproducible splits, folds, holdouts and balanced resampling.

All of them rest on `hash_rank`: each row gets a seeded 64-bit hash of its key
and its rank in hash order within its class. Ranks are computed without
sorting a whole class in one task: rows are spread over `buckets` hash buckets
per class, a tiny (class, bucket) count table gives each bucket's offset, and
rows are ranked within their bucket. The result depends only on the seed and
the keys, never on partitioning, and a class holding most of the rows is still
split across `buckets` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
BUCKETS = 4096
NULL_CLASS = "\u0000null"


def _hash(seed: int, keys: list[str]) -> Column:
    return F.xxhash64(F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])


def hash_rank(
    df: DataFrame,
    class_col: str | None,
    keys: list[str],
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add `_rank` (1-based, in seeded hash order within the class) and `_class_n`.

    `class_col=None` ranks all rows together.
    """
    if buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two")
    # both expressions are non-nullable, so the join below infers no NOT NULL
    # filter: the two uses of `tagged` stay identical and share one exchange
    cls = F.coalesce(F.col(class_col), F.lit(NULL_CLASS)) if class_col else F.lit("all")
    h = _hash(seed, keys)
    tagged = df.withColumn("_cls", cls).withColumn("_h", h).withColumn("_b", F.col("_h").bitwiseAND(F.lit(buckets - 1)))
    counts = tagged.groupBy("_cls", "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wc = Window.partitionBy("_cls").orderBy("_b")
    offsets = counts.select(
        "_cls",
        "_b",
        (F.sum("_bn").over(wc.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_bn").over(Window.partitionBy("_cls")).alias("_class_n"),
    ).fillna(0, subset=["_off"])
    # offsets has at most classes x buckets rows: a bounded broadcast
    within = Window.partitionBy("_cls", "_b").orderBy("_h", *keys)
    ranked = tagged.join(F.broadcast(offsets), ["_cls", "_b"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(within)
    )
    return ranked.drop("_h", "_b", "_off", "_cls")


def check_share(name: str, value: float) -> None:
    if not (0.0 < float(value) < 1.0):
        raise ValueError(f"{name} must be strictly between 0 and 1, got {value}")


def stratified_split(
    df: DataFrame,
    label_col: str,
    keys: list[str],
    test_size: float = 0.2,
    val_size: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` in train / validation / test with per-class proportions.

    `test_size` is the share held out from training and `val_size` the share of
    the held-out part that becomes test: train 1-t, validation t(1-v), test t*v.
    Per class, train and test counts are rounded shares and validation takes
    the rest, so every count is within one row of its share.
    """
    check_share("test_size", test_size)
    check_share("val_size", val_size)
    r = hash_rank(df, label_col, keys, seed)
    n = F.col("_class_n")
    n_train = F.round(n * F.lit(1.0 - test_size))
    n_test = F.round(n * F.lit(test_size * val_size))
    split = (
        F.when(F.col("_rank") <= n_train, "train")
        .when(F.col("_rank") > n - n_test, "test")
        .otherwise("validation")
    )
    return r.withColumn("split", split).drop("_rank", "_class_n")


def stratified_folds(
    df: DataFrame, label_col: str, keys: list[str], k: int = 3, seed: int = SEED
) -> DataFrame:
    """Add `fold` in 0..k-1; per class the fold sizes differ by at most one."""
    r = hash_rank(df, label_col, keys, seed)
    return r.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_class_n")


def random_holdout(df: DataFrame, keys: list[str], share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add `holdout`: true for exactly floor(share * n) rows chosen by seeded hash order."""
    check_share("share", share)
    r = hash_rank(df, None, keys, seed)
    return r.withColumn("holdout", F.col("_rank") <= F.floor(F.col("_class_n") * F.lit(share))).drop(
        "_rank", "_class_n"
    )


def balanced_copies(df: DataFrame, label_col: str, keys: list[str], seed: int = SEED) -> DataFrame:
    """Draw as many rows as there are, with replacement, equally many of each present class.

    A class gets N/k of the N draws (the remainder going one each to the first
    classes in name order); each draw picks a row of its class by seeded rank.
    Draws are counted per rank before they meet the rows. Returns the rows drawn
    at least once with `copies`. The driver sees one count per class.
    """
    sizes = sorted((r[label_col], r["count"]) for r in df.filter(F.col(label_col).isNotNull()).groupBy(label_col).count().collect())
    if not sizes:
        return df.limit(0).withColumn("copies", F.lit(0).cast("bigint"))
    names, counts = (F.array(*[F.lit(v) for v in col]) for col in zip(*sizes))
    draws = df.sparkSession.range(sum(n for _, n in sizes)).withColumn("_turn", F.pmod("id", F.lit(len(sizes))).cast("int"))
    drawn = draws.select(
        F.get(names, "_turn").alias("_class"),
        (F.pmod(F.xxhash64(F.lit(f"draw {seed}"), "id"), F.get(counts, "_turn")) + 1).alias("_pick"),
    ).groupBy("_class", "_pick").agg(F.count(F.lit(1)).alias("copies"))
    ranked = hash_rank(df, label_col, keys, seed)
    return ranked.join(drawn, (F.col(label_col) == F.col("_class")) & (F.col("_rank") == F.col("_pick"))).drop(
        "_rank", "_class_n", "_class", "_pick")


def chronological_split(
    windows: DataFrame, train: float = 0.6, validation: float = 0.2
) -> DataFrame:
    """Time-ordered split by window end date with an embargo across each cut.

    Cut d1 is the least end date with at least train*N windows at or before it,
    d2 likewise for (train+validation)*N. The date histogram has one row per
    trading day, so the cuts come from a tiny aggregate; windows whose target
    date crosses the cut after their own split become 'embargo'.
    """
    hist = windows.groupBy("end_date").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("end_date")  # one row per calendar day
    cum = hist.select(
        "end_date",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"),
    )
    cuts = cum.agg(
        F.min(F.when(F.col("_cum") >= F.col("_n") * F.lit(train), F.col("end_date"))).alias("d1"),
        F.min(F.when(F.col("_cum") >= F.col("_n") * F.lit(train + validation), F.col("end_date"))).alias("d2"),
    ).first()
    d1, d2 = F.lit(cuts["d1"]), F.lit(cuts["d2"])
    base = F.when(F.col("end_date") <= d1, "train").when(F.col("end_date") <= d2, "validation").otherwise("test")
    split = (
        F.when((base == "train") & (F.col("target_date") > d1), "embargo")
        .when((base == "validation") & (F.col("target_date") > d2), "embargo")
        .otherwise(base)
    )
    return windows.withColumn("split", split)
