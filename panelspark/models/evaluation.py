"""Evaluation of model predictions per split, and evaluation-log records."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.predictions import class_report, confusion
from panelspark.schema import ACTIONS


def split_confusion(scored: DataFrame, group: str = "dataset_type") -> DataFrame:
    """Nine (true, predicted) cells per group, zeros included, from one pass over the scored rows."""
    named = scored.select(F.col(group).alias("model_name"), "true_label", F.col("predicted_label").alias("action"))
    return confusion(named).withColumnRenamed("model_name", group)


def split_report(scored: DataFrame, group: str = "dataset_type") -> DataFrame:
    """Class report per split: one row per split and label (three classes, macro and weighted avg)."""
    return class_report(split_confusion(scored, group), group)


def price_metrics(scored: DataFrame, group: str = "dataset_type") -> DataFrame:
    """MAE, RMSE, MAPE and R2 of last_price * (1 + predicted_return) against the realised future price."""
    e = F.col("last_price") * (1 + F.col("predicted_return")) - F.col("future_price")
    x = scored.filter(F.col("future_price").isNotNull() & F.col("last_price").isNotNull()).withColumn("_e", e)
    g = x.groupBy(group).agg(
        F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        (F.avg(F.abs("_e") / F.greatest(F.abs("future_price"), F.lit(1e-8))) * 100).alias("mape"),
        F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
        F.var_pop("future_price").alias("_v"),
        F.count(F.lit(1)).alias("_n"),
    )
    return g.select(group, "mae", "rmse", "mape",
                    F.when(F.col("_v") > 0, 1 - F.col("_sse") / (F.col("_v") * F.col("_n"))).alias("r2"))


def evaluation_records(cells: DataFrame, model_name: str, prices: DataFrame | None = None) -> DataFrame:
    """Events of the evaluation change feed that record one run.

    A save event per split holds its classification report and confusion matrix
    (rows true, columns predicted); with `prices`, the output of
    `price_metrics`, a merge event adds the price errors. `cells` is the output
    of `split_confusion`. `evaluation_id` is model_split_yyyymmdd_HHMMSS_<8 hex>.
    """
    stamp = dt.datetime.now(dt.timezone.utc)
    per_label = F.map_from_entries(F.collect_list(F.struct(
        F.col("label"),
        F.struct(F.col("precision"), F.col("recall"), F.col("f1").alias("f1-score"),
                 F.col("support").cast("double").alias("support")),
    )))
    reports = class_report(cells, "dataset_type").groupBy("dataset_type").agg(
        per_label.alias("m"), F.first("accuracy").alias("accuracy"))
    cell = lambda t, p: F.sum(F.when((F.col("true_label") == t) & (F.col("predicted_label") == p), F.col("count")).otherwise(0))
    matrices = cells.groupBy("dataset_type").agg(
        F.array(*[F.array(*[cell(t, p) for p in ACTIONS]) for t in ACTIONS]).alias("confusion_matrix"))
    saved = F.to_json(F.struct(
        *[F.col("m")[a].alias(a) for a in ACTIONS],
        F.col("accuracy"),
        F.col("m")["macro avg"].alias("macro avg"),
        F.col("m")["weighted avg"].alias("weighted avg"),
        F.col("confusion_matrix"),
    ))
    eid = F.concat_ws("_", F.lit(model_name), F.col("dataset_type"), F.lit(stamp.strftime("%Y%m%d_%H%M%S")),
                      F.lit(uuid.uuid4().hex[:8]))

    def event(op: str, metrics: Column, at: dt.datetime, named: bool) -> list[Column]:
        told = lambda c, kind: (c if named else F.lit(None).cast(kind))
        return [
            F.abs(F.xxhash64(eid, F.lit(op))).alias("event_id"), eid.alias("evaluation_id"), F.lit(op).alias("op"),
            told(F.lit(model_name), "string").alias("model_name"), told(F.col("dataset_type"), "string").alias("dataset_type"),
            told(F.lit(stamp), "timestamp").alias("evaluation_timestamp"), F.lit(None).cast("string").alias("visualization_path"),
            metrics.alias("metrics_json"), F.lit(at).alias("event_time"),
        ]

    events = reports.join(matrices, "dataset_type").select(*event("save", saved, stamp, True))
    if prices is None:
        return events
    errors = F.to_json(F.struct(F.struct("mae", "rmse", "mape", "r2").alias("price_regression")))
    return events.union(prices.select(*event("merge", errors, stamp + dt.timedelta(milliseconds=1), False)))
