"""Logged predictions joined to the labels and prices that actually followed.

Truth for a forest prediction is the clean panel row at (ticker, as_of_date);
for a sequence prediction it is the ticker's first clean row dated after
as_of_date. Both lookups become one equi-join: every clean row is expanded to
the calendar days it answers for (`day_map`), so each prediction finds the row
at its day and the next row by (ticker, day). The expansion is bounded by the
calendar per ticker, and the join key includes the day, so a heavily requested
ticker spreads over many keys instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import normalize_action
from panelspark.schema import ACTIONS


def unique_predictions(log: DataFrame, *columns: str) -> DataFrame:
    """One row per prediction_id, with the named columns.

    Rows sharing an id are exact copies, so a plain `distinct` over the id and
    the columns in use is the same as deduplicating by id; only these are read
    and shuffled, and copies are folded before the shuffle.
    """
    return log.select("prediction_id", *columns).distinct()


def with_action(log: DataFrame, missing: str | None = None) -> DataFrame:
    return log.withColumn("action", normalize_action("predicted_action", missing))


def day_map(clean: DataFrame) -> DataFrame:
    """(ticker, day) -> the clean row dated `day` (if any) and the first clean row after `day`.

    Each clean row D, with previous clean date P and next clean row N, answers
    for the days P+1 .. D: on those before D its next row is D itself; on D
    the row at the day is D and the next row is N. The first row of a ticker
    also answers for the day before it. Every (ticker, day) appears once.
    Columns: ticker, day, at_label, at_close, next_date, next_label, next_close.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    c = clean.select(
        "ticker", "date", "label", "close",
        F.lag("date").over(w).alias("_prev"),
        F.lead("date").over(w).alias("_nd"),
        F.lead("label").over(w).alias("_nl"),
        F.lead("close").over(w).alias("_nc"),
    )
    start = F.coalesce(F.date_add("_prev", 1), F.date_sub("date", 1))
    c = c.withColumn("day", F.explode(F.sequence(start, F.col("date"))))
    on_row = F.col("day") == F.col("date")
    return c.select(
        "ticker", "day",
        F.when(on_row, F.col("label")).alias("at_label"),
        F.when(on_row, F.col("close")).alias("at_close"),
        F.when(on_row, F.col("_nd")).otherwise(F.col("date")).alias("next_date"),
        F.when(on_row, F.col("_nl")).otherwise(F.col("label")).alias("next_label"),
        F.when(on_row, F.col("_nc")).otherwise(F.col("close")).alias("next_close"),
    )


def _with_days(preds: DataFrame, clean: DataFrame) -> DataFrame:
    """Predictions joined to the day map on ticker and day: one equi-join for every lookup.

    All days before a ticker's first row have the same answer, so they are
    looked up as the day before it, however far back a date lies.
    """
    firsts = clean.groupBy("ticker").agg(F.date_sub(F.min("date"), 1).alias("_before"))
    dated = preds.join(firsts, "ticker").withColumn("day", F.greatest("as_of_date", "_before")).drop("_before")
    return dated.join(day_map(clean), ["ticker", "day"]).drop("day")


def truth_pairs(preds: DataFrame, clean: DataFrame) -> DataFrame:
    """Evaluated (true, predicted) pairs: forest truth is the row at as_of_date, sequence truth the next row."""
    p = with_action(unique_predictions(
        preds, "model_name", "model_type", "ticker", "as_of_date", "predicted_action", "prob_buy", "prob_sell", "prob_hold",
    )).filter(F.col("action").isin(*ACTIONS)).filter(F.col("model_type").isin("random_forest", "lstm")).drop("predicted_action")
    j = _with_days(p, clean)
    truth = F.when(F.col("model_type") == "random_forest", F.col("at_label")).otherwise(F.col("next_label"))
    return j.withColumn("true_label", truth).filter(F.col("true_label").isNotNull()).drop(
        "at_label", "at_close", "next_date", "next_label", "next_close"
    )


def confusion(pairs: DataFrame) -> DataFrame:
    """All nine (true, predicted) cells per model with at least one pair, zeros included.

    One conditional aggregation per model (nine counters), then the nine
    counters are unpivoted: no scaffold join and no second pass over the pairs.
    """
    cells = [(t, q) for t in ACTIONS for q in ACTIONS]
    g = pairs.groupBy("model_name").agg(
        *[F.count_if((F.col("true_label") == t) & (F.col("action") == q)).alias(f"_{t}_{q}") for t, q in cells]
    )
    rows = F.array(*[F.struct(F.lit(t).alias("true_label"), F.lit(q).alias("predicted_label"),
                              F.col(f"_{t}_{q}").alias("count")) for t, q in cells])
    return g.select("model_name", F.inline(rows))


def _div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def class_report(confusion_df: DataFrame, group: str = "model_name") -> DataFrame:
    """Precision, recall, F1, support per class plus macro / weighted averages and accuracy.

    Works on the nine-cell confusion table, so it is a tiny aggregate whatever
    the number of predictions. Zero divisions give 0.
    """
    c = F.col("count")
    aggs = [F.sum(c).alias("_total"), F.sum(F.when(F.col("true_label") == F.col("predicted_label"), c).otherwise(0)).alias("_hit")]
    for a in ACTIONS:
        aggs += [
            F.sum(F.when((F.col("true_label") == a) & (F.col("predicted_label") == a), c).otherwise(0)).alias(f"_tp_{a}"),
            F.sum(F.when(F.col("predicted_label") == a, c).otherwise(0)).alias(f"_pp_{a}"),
            F.sum(F.when(F.col("true_label") == a, c).otherwise(0)).alias(f"_sup_{a}"),
        ]
    g = confusion_df.groupBy(group).agg(*aggs)
    per = {}
    for a in ACTIONS:
        p = _div(F.col(f"_tp_{a}"), F.col(f"_pp_{a}"))
        r = _div(F.col(f"_tp_{a}"), F.col(f"_sup_{a}"))
        g = g.withColumn(f"_p_{a}", p).withColumn(f"_r_{a}", r)
        g = g.withColumn(f"_f_{a}", _div(2 * F.col(f"_p_{a}") * F.col(f"_r_{a}"), F.col(f"_p_{a}") + F.col(f"_r_{a}")))
        per[a] = a
    acc = _div(F.col("_hit"), F.col("_total"))
    rows = [
        F.struct(F.lit(a).alias("label"), F.col(f"_p_{a}").alias("precision"), F.col(f"_r_{a}").alias("recall"),
                 F.col(f"_f_{a}").alias("f1"), F.col(f"_sup_{a}").cast("bigint").alias("support"))
        for a in ACTIONS
    ]

    def avg_of(kind: str, weighted: bool):
        if weighted:
            return _div(sum(F.col(f"_{kind}_{a}") * F.col(f"_sup_{a}") for a in ACTIONS), F.col("_total"))
        return sum(F.col(f"_{kind}_{a}") for a in ACTIONS) / F.lit(len(ACTIONS))

    for name, weighted in (("macro avg", False), ("weighted avg", True)):
        rows.append(
            F.struct(F.lit(name).alias("label"), avg_of("p", weighted).alias("precision"),
                     avg_of("r", weighted).alias("recall"), avg_of("f", weighted).alias("f1"),
                     F.col("_total").cast("bigint").alias("support"))
        )
    return g.select(group, F.inline(F.array(*rows)), acc.alias("accuracy"))


def return_pairs(preds: DataFrame, clean: DataFrame) -> DataFrame:
    """Predictions with a usable return: p0 = close at as_of_date, y = close of the next clean row."""
    p = unique_predictions(preds, "model_name", "model_type", "ticker", "as_of_date", "predicted_return").filter(
        F.col("predicted_return").isNotNull() & ~F.isnan("predicted_return"))
    j = _with_days(p, clean).select(*p.columns, F.col("at_close").alias("p0"), F.col("next_close").alias("y"))
    return j.filter(F.col("p0").isNotNull() & F.col("y").isNotNull() & (F.col("p0") != 0))


def return_metrics(pairs: DataFrame) -> DataFrame:
    """Per model and kind ('model' forecast vs 'zero_return' baseline): n, MAE, RMSE, MAPE, R2, return MAE."""
    kinds = F.array(
        F.struct(F.lit("model").alias("kind"), F.col("predicted_return").alias("r")),
        F.struct(F.lit("zero_return").alias("kind"), F.lit(0.0).alias("r")),
    )
    x = pairs.select("model_name", "p0", "y", F.inline(kinds))
    e = F.col("p0") * (1 + F.col("r")) - F.col("y")
    x = x.withColumn("e", e)
    g = x.groupBy("model_name", "kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        (F.avg(F.abs("e") / F.greatest(F.abs("y"), F.lit(1e-8))) * 100).alias("mape"),
        F.sum(F.col("e") * F.col("e")).alias("_sse"),
        F.var_pop("y").alias("_vy"),
        F.avg(F.abs((F.col("y") / F.col("p0") - 1) - F.col("r"))).alias("return_mae"),
    )
    r2 = F.when(F.col("_vy") > 0, 1 - F.col("_sse") / (F.col("_vy") * F.col("n")))
    return g.select("model_name", "kind", "n", "mae", "rmse", "mape", r2.alias("r2"), "return_mae")


def focal_loss(pairs: DataFrame, rpairs: DataFrame, gamma: float = 3.0,
               w_action: float = 20.0, w_return: float = 50.0) -> DataFrame:
    """Per sequence model: mean focal loss of the true-class probability, return MSE, weighted sum."""
    lstm = pairs.filter(
        (F.col("model_type") == "lstm")
        & F.col("prob_buy").isNotNull() & F.col("prob_sell").isNotNull() & F.col("prob_hold").isNotNull()
    )
    p = F.when(F.col("true_label") == "buy", F.col("prob_buy")).when(
        F.col("true_label") == "sell", F.col("prob_sell")).otherwise(F.col("prob_hold"))
    ce = -F.ln(p)
    focal = F.when(p == 0, F.lit(float("inf"))).otherwise(F.pow(1 - F.exp(-ce), F.lit(gamma)) * ce)
    act = lstm.groupBy("model_name").agg(F.count(F.lit(1)).alias("n_action"), F.avg(focal).alias("focal_loss"))
    ret = rpairs.filter(F.col("model_type") == "lstm").withColumn(
        "d", F.col("predicted_return") - (F.col("y") / F.col("p0") - 1)
    ).groupBy("model_name").agg(F.count(F.lit(1)).alias("n_return"), F.avg(F.col("d") * F.col("d")).alias("return_mse"))
    j = act.join(ret, "model_name", "full").fillna(0, subset=["n_action", "n_return"])
    return j.select(
        "model_name", "n_action", "focal_loss", "n_return", "return_mse",
        (F.lit(w_action) * F.col("focal_loss") + F.lit(w_return) * F.col("return_mse")).alias("multitask_loss"),
    ).filter((F.col("n_action") > 0) | (F.col("n_return") > 0))


def backfill(preds: DataFrame, clean: DataFrame, model_name: str) -> DataFrame:
    """Clean panel rows with the prediction of `model_name` that forecast them (others NULL).

    The target row is the row at as_of_date for a forest and the next clean row
    for a sequence model; several predictions on one row keep the latest request.
    """
    p = with_action(unique_predictions(
        preds.filter(F.col("model_name") == model_name),
        "requested_at", "model_type", "ticker", "as_of_date", "predicted_action", "predicted_return",
    )).filter(
        F.col("action").isNotNull() & F.col("model_type").isin("random_forest", "lstm")
    )
    p = p.select("prediction_id", "requested_at", "model_type", "ticker", "as_of_date", "action", "predicted_return")
    j = _with_days(p, clean)
    target = F.when(F.col("model_type") == "random_forest", F.when(F.col("at_label").isNotNull(), F.col("as_of_date"))) \
        .otherwise(F.col("next_date"))
    landed = j.select(
        "ticker", target.alias("target_date"), "requested_at", "prediction_id", "action", "as_of_date",
        (F.col("at_close") * (1 + F.col("predicted_return"))).alias("predicted_price"),
    ).filter(F.col("target_date").isNotNull())
    best = landed.groupBy("ticker", "target_date").agg(
        F.max_by(F.struct("action", "as_of_date", "predicted_price"), F.struct("requested_at", "prediction_id")).alias("_b")
    )
    return clean.select("ticker", "date", "close", "label").join(
        best.select("ticker", F.col("target_date").alias("date"),
                    F.col("_b.action").alias("predicted_action"),
                    F.col("_b.as_of_date").alias("as_of_date"),
                    F.col("_b.predicted_price").alias("predicted_price")),
        ["ticker", "date"],
        "left",
    )


def most_logged_model(preds: DataFrame) -> str | None:
    """Model with the most logged predictions (ties: smallest name)."""
    top = (unique_predictions(preds, "model_name").groupBy("model_name").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "model_name").limit(1).collect())
    return top[0]["model_name"] if top else None
