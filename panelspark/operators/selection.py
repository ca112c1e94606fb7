"""Choosing a handful of tickers to enrich or display.

Both selections need only the first few tickers of some ordered candidate
sets, so each candidate set is reduced with an ordered `limit` (a distributed
top-k: every partition keeps its k smallest, then those are merged). Only those
few names reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _smallest(df: DataFrame, k: int) -> list[str]:
    return [r["ticker"] for r in df.select("ticker").distinct().orderBy("ticker").limit(k).collect()]


def sample_tickers(clean: DataFrame, max_samples: int = 5, check_limit: int = 20,
                   lookback: int = 32, horizon: int = 1) -> DataFrame:
    """First `max_samples` tickers with more than lookback+horizon+10 clean rows among the
    first `check_limit` tickers in string order; if none qualifies, the first candidates."""
    spark = clean.sparkSession
    counts = clean.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    cands = counts.orderBy("ticker").limit(check_limit).collect()
    need = lookback + horizon + 10
    valid = [r["ticker"] for r in cands if r["n"] > need]
    chosen = valid[:max_samples] if valid else [r["ticker"] for r in cands][:max_samples]
    ok = {r["ticker"]: r["n"] > need for r in cands}
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("rank", T.IntegerType()),
                           T.StructField("valid", T.BooleanType())])
    return spark.createDataFrame([(t, i + 1, ok[t]) for i, t in enumerate(chosen)], schema)


def diverse_tickers(backfilled: DataFrame, k: int = 5) -> DataFrame:
    """Up to k tickers so that buy, sell and hold predictions each appear, then predicted, then any.

    Each step takes the smallest ticker not yet chosen; at most k names per
    candidate set are ever fetched.
    """
    spark: SparkSession = backfilled.sparkSession
    flags = backfilled.groupBy("ticker").agg(
        F.bool_or(F.col("predicted_action") == "buy").alias("has_buy"),
        F.bool_or(F.col("predicted_action") == "sell").alias("has_sell"),
        F.bool_or(F.col("predicted_action") == "hold").alias("has_hold"),
        F.bool_or(F.col("predicted_action").isNotNull()).alias("has_prediction"),
    )
    flags = flags.cache()
    cand = {
        "buy": _smallest(flags.filter("has_buy"), k),
        "sell": _smallest(flags.filter("has_sell"), k),
        "hold": _smallest(flags.filter("has_hold"), k),
        "predicted": _smallest(flags.filter("has_prediction"), k),
        "fill": _smallest(flags, 2 * k),
    }
    flags.unpersist()
    chosen: list[tuple[str, str]] = []
    for reason in ("buy", "sell", "hold"):
        for t in cand[reason]:
            if t not in {c for c, _ in chosen}:
                chosen.append((t, reason))
                break
    for reason in ("predicted", "fill"):
        for t in cand[reason]:
            if len(chosen) >= k:
                break
            if t not in {c for c, _ in chosen}:
                chosen.append((t, reason))
    chosen = chosen[:k]
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("rank", T.IntegerType()),
                           T.StructField("reason", T.StringType())])
    return spark.createDataFrame([(t, i + 1, r) for i, (t, r) in enumerate(chosen)], schema)
