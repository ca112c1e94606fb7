"""Served predictions judged by what followed: versions compared, signals backtested, thresholds tuned."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import utc_day
from panelspark.operators.predictions import unique_predictions, with_action
from panelspark.operators.windows import ticker_order
from panelspark.schema import ACTIONS

# tasks get the functions of this module with the job, so executors need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Draws behind an interval. Its ends then lie within 0.3 points of the 2.5% and 97.5% points asked for.
DRAWS = 20_000
INTERVAL = (0.025, 0.975)
#: Share of a model's predictions, oldest first, that thresholds are chosen on.
PAST = 0.6


def _measures(cells: np.ndarray) -> dict[str, np.ndarray]:
    """Accuracy and macro F1 of confusion matrices whose nine cells (rows true) lie along the last axis."""
    m = cells.reshape(*cells.shape[:-1], len(ACTIONS), len(ACTIONS)).astype(float)
    right = np.diagonal(m, axis1=-2, axis2=-1)
    either = m.sum(axis=-1) + m.sum(axis=-2)
    return {"accuracy": right.sum(axis=-1) / m.sum(axis=(-1, -2)),
            "macro_f1": (2 * right / np.maximum(either, 1)).mean(axis=-1)}


def compare(a: np.ndarray, b: np.ndarray, seed_a: int, seed_b: int, draws: int = DRAWS) -> list[dict]:
    """Each measure of two versions, and the interval of its difference if their pairs were drawn anew.

    Drawing n pairs with replacement only changes how many fall into each of
    the nine cells, so a draw is nine numbers, however many predictions there are.
    """
    told, drawn = [_measures(a), _measures(b)], []
    for cells, seed in ((a, seed_a), (b, seed_b)):
        drawn.append(_measures(np.random.default_rng(seed).multinomial(cells.sum(), cells / cells.sum(), size=draws)))
    out = []
    for measure in told[0]:
        low, high = np.quantile(drawn[1][measure] - drawn[0][measure], INTERVAL)
        out.append({"measure": measure, "value_a": told[0][measure], "value_b": told[1][measure], "low": low, "high": high})
    return out


def ab_test(pairs: DataFrame) -> DataFrame:
    """Every two versions of a model type on the (true_label, action) `pairs` of what they served.

    The predictions are read once, for nine counts a version. The draws depend on
    a version's name and counts alone, so the same input gives the same rows.
    """
    hit = lambda true, action: F.count_if((F.col("true_label") == true) & (F.col("action") == action))
    versions = pairs.groupBy("model_type", "model_name").agg(F.array(*[hit(t, p) for t in ACTIONS for p in ACTIONS]).alias("cells"))
    side = lambda s: versions.select("model_type", F.col("model_name").alias(f"version_{s}"), F.col("cells").alias(f"cells_{s}"),
                                     F.crc32(F.col("model_name").cast("binary")).alias(f"seed_{s}"))

    @F.pandas_udf("array<struct<measure string, value_a double, value_b double, low double, high double>>")
    def judged(a: pd.Series, b: pd.Series, seed_a: pd.Series, seed_b: pd.Series) -> pd.Series:
        return pd.Series([compare(np.asarray(x), np.asarray(y), s, t) for x, y, s, t in zip(a, b, seed_a, seed_b)])

    both = side("a").join(side("b"), "model_type").where("version_a < version_b")
    total = lambda s: F.aggregate(f"cells_{s}", F.lit(0).cast("long"), lambda n, x: n + x).alias(f"n_{s}")
    found = both.select("model_type", "version_a", "version_b", total("a"), total("b"),
                        F.inline(judged("cells_a", "cells_b", "seed_a", "seed_b")))
    better = F.when(F.col("low") > 0, F.col("version_b")).when(F.col("high") < 0, F.col("version_a"))
    return found.select("model_type", "version_a", "version_b", "measure", "n_a", "n_b", "value_a", "value_b",
                        (F.col("value_b") - F.col("value_a")).alias("difference"), "low", "high", better.alias("better"))


def backtest(log: DataFrame, clean: DataFrame) -> DataFrame:
    """Per model and day, what its buy and sell signals gained by the ticker's next row, beside the whole market.

    The first prediction for a ticker and day is the signal, if it was asked no
    later than on the day of that next row: whoever asks afterwards knows the outcome.
    """
    following = ticker_order()
    returns = clean.select("ticker", F.col("date").alias("as_of_date"), F.lead("date").over(following).alias("next_date"),
                           F.when(F.col("close") != 0, F.lead("close").over(following) / F.col("close") - 1).alias("return")).where("return is not null")
    market = returns.groupBy("as_of_date").agg(F.avg("return").alias("market"))
    asked = with_action(unique_predictions(log, "model_name", "ticker", "as_of_date", "requested_at", "predicted_action"))
    first = asked.groupBy("model_name", "ticker", "as_of_date").agg(
        F.min_by(F.struct("action", "requested_at"), F.struct("requested_at", "prediction_id")).alias("first"))
    signals = first.select("model_name", "ticker", "as_of_date", "first.*").where(F.col("action").isin("buy", "sell"))
    gained = signals.join(returns, ["ticker", "as_of_date"]).where(utc_day("requested_at") <= F.col("next_date"))
    gain = F.when(F.col("action") == "buy", F.col("return")).otherwise(-F.col("return"))
    daily = gained.groupBy("model_name", "as_of_date").agg(
        F.count_if(F.col("action") == "buy").alias("buys"), F.count_if(F.col("action") == "sell").alias("sells"), F.avg(gain).alias("gain"))
    # a model has one row a day here, so its running total is short
    so_far = F.sum("gain").over(Window.partitionBy("model_name").orderBy("as_of_date"))
    return daily.withColumn("total_gain", so_far).join(market, "as_of_date").select(
        "model_name", "as_of_date", "buys", "sells", "gain", "total_gain", "market")


def _scores(says_yes: Column, is_label: Column, prefix: str = "") -> list[Column]:
    """Precision, recall and F1 of a yes-or-no answer over a group; 0 where nothing is to divide by."""
    tp, yes, true = (F.count_if(c) for c in (says_yes & is_label, says_yes, is_label))
    part = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return [part(tp, yes).alias(f"{prefix}precision"), part(tp, true).alias(f"{prefix}recall"), part(2 * tp, yes + true).alias(f"{prefix}f1")]


def best_thresholds(pairs: DataFrame, past: float = PAST) -> DataFrame:
    """Per model and label, the probability from which on to say yes, chosen on past pairs and tested on later ones.

    `pairs` is the output of `truth_pairs`; pairs without all three
    probabilities don't count. Candidates are the distinct probabilities, of which
    logs with six decimals hold a million a label at most.
    """
    probabilities = [f"prob_{a}" for a in ACTIONS]
    whole = pairs
    for p in probabilities:
        whole = whole.where(F.col(p).isNotNull() & ~F.isnan(p))
    up_to = Window.partitionBy("model_name").orderBy("as_of_date")
    days = whole.groupBy("model_name", "as_of_date").agg(F.count("*").alias("n")).select(
        "model_name", "as_of_date", F.sum("n").over(up_to).alias("so_far"), F.sum("n").over(Window.partitionBy("model_name")).alias("all"))
    # compared in whole hundredths: 0.6 times a number may come out just above it
    cuts = days.where(F.col("so_far") * 100 >= F.col("all") * round(past * 100)).groupBy("model_name").agg(F.min("as_of_date").alias("cut_date"))
    told = F.array(*[F.struct(F.lit(a).alias("label"), F.col(p).alias("p"), (F.col("true_label") == a).alias("is_label"), (F.col("action") == a).alias("plain"))
                     for a, p in zip(ACTIONS, probabilities)])
    asked = whole.join(cuts, "model_name").select("model_name", "cut_date", (F.col("as_of_date") > F.col("cut_date")).alias("later"), F.inline(told))

    steps = asked.where("not later").groupBy("model_name", "label", "p").agg(F.count("*").alias("n"), F.count_if("is_label").alias("true"))
    label = Window.partitionBy("model_name", "label")
    down = label.orderBy(F.desc("p"))
    f1 = F.coalesce(F.try_divide(2 * F.sum("true").over(down), F.sum("n").over(down) + F.sum("true").over(label)), F.lit(0.0))
    best = steps.select("model_name", "label", "p", f1.alias("f1")).groupBy("model_name", "label").agg(
        F.max(F.struct("f1", "p")).alias("b")).select("model_name", "label", F.col("b.p").alias("threshold"), F.col("b.f1").alias("past_f1"))
    later = F.col("later")
    return asked.join(best, ["model_name", "label"]).groupBy("model_name", "label", "cut_date", "threshold", "past_f1").agg(
        F.count_if(later).alias("later_pairs"), *_scores(later & (F.col("p") >= F.col("threshold")), later & F.col("is_label")),
        *_scores(later & F.col("plain"), later & F.col("is_label"), "plain_"))
