"""Model jobs: train, evaluate, save, and score with the forest and sequence models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions import parse_json
from panelspark.models import calibration as CAL
from panelspark.models import evaluation as MEV
from panelspark.models import forest as RF
from panelspark.models import store
from panelspark.operators import evaluation_log as EV
from panelspark.operators import panel as P
from panelspark.operators import split as SP
from panelspark.operators import training_log as TR
from panelspark.operators.predictions import class_report
from panelspark.plans.quotes import load_clean_panel
from panelspark.schema import ACTIONS, FEATURES
from panelspark.session import job_dir, write_and_read, write_snapshot
from panelspark.sources import payloads as PL
from panelspark.sources.tables import read_panel, read_table, table_path

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("dataset_type", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("support", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
])


def _panel_tag(base_dir: str) -> str:
    return table_path(base_dir, "featured_quotes")


def forest_model_root(spark: SparkSession, base_dir: str) -> str:
    return job_dir(spark, "forest_model", _panel_tag(base_dir))


@dataclass(frozen=True)
class TrainingRun:
    """What a training run produced."""

    #: Scores per split and label.
    report: DataFrame
    #: The written split assignment, and its column that holds the label.
    split: DataFrame
    label: str
    #: Folder of the saved model.
    path: str


def forest_train_evaluate(spark: SparkSession, base_dir: str, cfg: RF.ForestConfig | None = None,
                          model_name: str = "random_forest") -> DataFrame:
    """Whole forest run; returns the per-split class report."""
    return forest_run(spark, base_dir, cfg, model_name).report


def forest_run(spark: SparkSession, base_dir: str, cfg: RF.ForestConfig | None = None,
               model_name: str = "random_forest", clean: DataFrame | None = None, split: DataFrame | None = None) -> TrainingRun:
    """Clean and label, stratified split (written), cross-validated search, evaluation on
    validation and test (appended to the evaluation log), versioned model save.

    The caller can supply what a stage would make: `clean` (the cleaned and
    labelled panel, whose features may be text) and `split` (ticker, date, split).
    """
    cfg = cfg or RF.ForestConfig()
    clean = load_clean_panel(spark, base_dir) if clean is None else clean
    clean = P.coerce_numeric(clean.select("ticker", "date", "label", *cfg.features), cfg.features, "label")
    assigned = SP.stratified_split(clean, "label", ["ticker", "date"], cfg.test_size, cfg.val_size, cfg.seed) if split is None else (
        clean.join(split.select("ticker", "date", "split"), ["ticker", "date"]))
    written = write_snapshot(assigned, job_dir(spark, "forest_split", _panel_tag(base_dir), str(cfg.seed)))
    rows = spark.read.parquet(written)
    train_rows = rows.filter(F.col("split") == "train")
    model, cv = RF.train(spark, train_rows, cfg)
    held = RF.prepare(rows.filter(F.col("split").isin("validation", "test")))
    scored = RF.score(model, held).select(
        F.col("split").alias("dataset_type"), F.col("label").alias("true_label"),
        F.col("predicted_action").alias("predicted_label"),
    )
    cells = kept_small(MEV.split_confusion(scored))
    report = kept_small(class_report(cells, "dataset_type").select(*REPORT_SCHEMA.fieldNames()))
    append_evaluation_events(spark, MEV.evaluation_records(cells, model_name), base_dir)
    path = RF.save(spark, model, forest_model_root(spark, base_dir), {"model_name": model_name, "split": written, "search": cv})
    log.info("forest saved to %s", path)
    return TrainingRun(report, rows, "label", path)


def kept_small(df: DataFrame) -> DataFrame:
    """A result of a few rows (cells or scores per split), computed once and held by the driver."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def evaluation_events_dir(spark: SparkSession, base_dir: str) -> str:
    """Change-feed folder the training jobs append their evaluation save events to."""
    return job_dir(spark, "evaluation_events", _panel_tag(base_dir))


def append_evaluation_events(spark: SparkSession, events: DataFrame, base_dir: str) -> None:
    """Append save events; the evaluation log is `operators.evaluation_log.apply_events` over the folder."""
    events.write.mode("append").parquet(evaluation_events_dir(spark, base_dir))


def _trained_forest(spark: SparkSession, base_dir: str) -> str:
    """Folder of the forest that was trained last; the first call trains one."""
    root = forest_model_root(spark, base_dir)
    return store.latest_version(spark, root) or forest_run(spark, base_dir).path


def serving_forest(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, store.Serving]:
    """The forest that answers. Before any is deployed, the one trained last is."""
    root = forest_model_root(spark, base_dir)
    serving = store.serving(spark, root) or store.serve(spark, root, store.Serving("first", _trained_forest(spark, base_dir)))
    return PipelineModel.load(f"{serving.path}/model"), serving


def forest_cv_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four grid points of the forest search with their mean weighted F1 and the chosen one."""
    search = store.read_info(spark, _trained_forest(spark, base_dir))["search"]
    return spark.createDataFrame([tuple(s[c] for c in ("min_rows_per_leaf", "feature_subset", "mean_f1", "chosen")) for s in search],
                                 "min_rows_per_leaf int, feature_subset string, mean_f1 double, chosen boolean")


def forest_calibrate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correct the trained forest's probabilities on its validation rows, save both together, and
    report on its test rows how well the raw and the corrected ones match what happened."""
    path = _trained_forest(spark, base_dir)
    rows = spark.read.parquet(store.read_info(spark, path)["split"])
    model = CAL.calibrate(PipelineModel.load(f"{path}/model"), rows.where("split = 'validation'"))
    RF.save(spark, model, job_dir(spark, "forest_calibrated", _panel_tag(base_dir)), {"calibrates": path})
    return CAL.reliability(CAL.probabilities(model, rows.where("split = 'test'")))


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each panel feature in the serving forest (they sum to 1)."""
    model, _ = serving_forest(spark, base_dir)
    return spark.createDataFrame(RF.feature_importance(model), "feature string, importance double")


def _newest_per_ticker(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c not in ("ticker",)]
    best = df.groupBy("ticker").agg(F.max_by(F.struct(*cols), "date").alias("b"))
    return best.select("ticker", *[F.col(f"b.{c}").alias(c) for c in cols])


def _score_or_report(model, rows: DataFrame) -> DataFrame:
    expected = RF.model_features(model)
    usable, missing = RF.align(rows, expected)
    base = rows.select("ticker", F.col("date").alias("as_of_date"), *usable)
    if missing:
        log.warning("cannot score: table lacks features %s", ", ".join(missing))
        null = F.lit(None).cast("double")
        return base.select("ticker", "as_of_date", F.lit("missing_features").alias("status"),
                           F.lit(None).cast("string").alias("predicted_action"),
                           null.alias("prob_buy"), null.alias("prob_sell"), null.alias("prob_hold"))
    scored = RF.score(model, RF.safe_rows(base, expected))
    return scored.select("ticker", "as_of_date", F.lit("ok").alias("status"), "predicted_action",
                         "prob_buy", "prob_sell", "prob_hold")


def forest_score_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every ticker's newest curated panel row with the serving forest."""
    model, _ = serving_forest(spark, base_dir)
    raw = spark.read.parquet(table_path(base_dir, "featured_quotes"))
    present = [c for c in ["ticker", "date", "loaded_at", *FEATURES] if c in raw.columns]
    curated = P.latest_per_key(raw.select(*present).filter(F.col("ticker").isNotNull()), ["ticker", "date"],
                               ["loaded_at"])
    return _score_or_report(model, _newest_per_ticker(curated.drop("loaded_at")))


def forest_predict_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the serving forest to every clean panel row."""
    model, _ = serving_forest(spark, base_dir)
    clean = load_clean_panel(spark, base_dir)
    return RF.score(model, clean.select("ticker", "date", *RF.model_features(model))).select(
        "ticker", "date", "predicted_action", "prob_buy", "prob_sell", "prob_hold"
    )


def forest_score_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each ticker's newest row as the asset service reports it with the serving forest."""
    landed, _ = PL.land(read_table(spark, base_dir, "asset_payloads"))
    return forest_score_newest(spark, base_dir, PL.latest_quotes(landed))


def forest_score_newest(spark: SparkSession, base_dir: str, served: DataFrame) -> DataFrame:
    """Score the newest row per ticker of `served`, the output of `latest_quotes`."""
    model, _ = serving_forest(spark, base_dir)
    return _score_or_report(model, _newest_per_ticker(served.drop("fetched_at", "payload_id"))).drop("status")


SEQ_REPORT_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [
    T.StructField("mae", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
    T.StructField("mape", T.DoubleType()), T.StructField("r2", T.DoubleType()),
])


def sequence_model_root(spark: SparkSession, base_dir: str) -> str:
    return job_dir(spark, "sequence_model", _panel_tag(base_dir))


def sequence_train_evaluate(spark: SparkSession, base_dir: str, cfg=None,
                            model_name: str = "sequence_mlp") -> DataFrame:
    """Whole sequence run; returns the per-split class report with price errors."""
    return sequence_run(spark, base_dir, cfg, model_name).report


def sequence_run(spark: SparkSession, base_dir: str, cfg=None, model_name: str = "sequence_mlp",
                 clean: DataFrame | None = None, split: DataFrame | None = None,
                 scaler: tuple[list[float], list[float]] | None = None) -> TrainingRun:
    """Windows of cleaned rows, stratified window split (written), scaler fitted on training
    windows, network with an action and a return head, evaluation (appended to the evaluation log), training
    history and a versioned save of scaler and network together.

    The caller can supply what a stage would make: `clean` (the cleaned and
    labelled panel), `split` (ticker, end_date, split) and `scaler` (means and deviations).
    """
    from panelspark.models import sequence as SQ
    from panelspark.operators import scaler as S
    from panelspark.operators import windows as W

    cfg = cfg or SQ.SequenceConfig()
    clean = load_clean_panel(spark, base_dir) if clean is None else clean
    keys = W.lookback_windows(clean, cfg.lookback, cfg.horizon, cfg.features, with_seq=False).select(
        "ticker", "end_date", "y_action"
    )
    assigned = SP.stratified_split(keys, "y_action", ["ticker", "end_date"], cfg.test_size, cfg.val_size, cfg.seed) if split is None else (
        keys.join(split.select("ticker", "end_date", "split"), ["ticker", "end_date"]))
    split = write_and_read(spark, assigned, job_dir(spark, "window_split", _panel_tag(base_dir), str(cfg.seed)))
    clean_s = clean.join(split.select("ticker", F.col("end_date").alias("date"), "split"), ["ticker", "date"], "left")
    windows = W.window_ends(clean_s, cfg.lookback, cfg.horizon, cfg.features, carry=["split"])
    mean, std = scaler or S.scaler_arrays(
        S.fit_window_scaler(clean_s, None, cfg.lookback, cfg.features, end_flag=F.col("split") == "train")
    )
    model, history = SQ.train(windows, mean, std, cfg)
    held = SQ.score_ends(model, windows.withColumn("is_end", F.col("is_end") & F.col("split").isin("validation", "test")))
    held = held.select(F.col("split").alias("dataset_type"), F.col("y_action").alias("true_label"),
                       F.col("predicted_action").alias("predicted_label"), "last_price", "future_price",
                       "predicted_return").cache()
    cells, prices = kept_small(MEV.split_confusion(held)), kept_small(MEV.price_metrics(held))
    held.unpersist()
    report = class_report(cells, "dataset_type").join(prices, "dataset_type", "left")
    out = kept_small(report.select(*SEQ_REPORT_SCHEMA.fieldNames()))
    append_evaluation_events(spark, MEV.evaluation_records(cells, model_name, prices), base_dir)
    path = store.new_version(sequence_model_root(spark, base_dir))
    model.write().save(f"{path}/model")
    spark.createDataFrame([(h["epoch"], h["train_loss"], h["val_loss"]) for h in history], "epoch int, loss double, val_loss double").write.parquet(
        f"{path}/history")
    store.mark_complete(spark, path, {"model_name": model_name, "features": cfg.features, "lookback": cfg.lookback})
    return TrainingRun(out, split, "y_action", path)


def sequence_model(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, str]:
    """The newest saved sequence model with its scaler, and its folder; the first call trains one."""
    root = sequence_model_root(spark, base_dir)
    path = store.latest_version(spark, root)
    if path is None:
        sequence_train_evaluate(spark, base_dir)
        path = store.latest_version(spark, root)
    return PipelineModel.load(f"{path}/model"), path


def sequence_predict_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the saved sequence model to every lookback window."""
    from panelspark.models import sequence as SQ
    from panelspark.operators import windows as W

    model, _ = sequence_model(spark, base_dir)
    return SQ.score_ends(model, W.window_ends(load_clean_panel(spark, base_dir))).select(
        "ticker", "end_date", "predicted_action", "prob_buy", "prob_sell", "prob_hold", "predicted_return",
        "last_price", "predicted_price",
    )


def sequence_score_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every ticker's newest 32 clean rows; tickers with shorter histories are reported."""
    from panelspark.models import sequence as SQ
    from panelspark.operators import windows as W

    model, path = sequence_model(spark, base_dir)
    lookback = int(store.read_info(spark, path).get("lookback", 32))
    clean = load_clean_panel(spark, base_dir)
    newest = clean.groupBy("ticker").agg(
        F.max("date").alias("as_of_date"), F.max_by("close", "date").alias("last_price")
    )
    return score_windows(model, newest.join(W.latest_windows(clean, lookback).select("ticker", "seq"), "ticker", "left"))


def score_windows(model: PipelineModel, newest: DataFrame) -> DataFrame:
    """Score each ticker's newest window (ticker, as_of_date, last_price, seq); without one, the status says why not."""
    from panelspark.models import sequence as SQ

    answer = ["predicted_action", "prob_buy", "prob_sell", "prob_hold", "predicted_return", "predicted_price"]
    scored = SQ.score(model, newest.where("seq is not null")).select(
        "ticker", "as_of_date", "last_price", F.lit("ok").alias("status"), *answer)
    short = newest.where("seq is null").select("ticker", "as_of_date", "last_price", F.lit("insufficient_history").alias("status"))
    return scored.unionByName(short, allowMissingColumns=True)


def enrich_with_predictions(spark: SparkSession, base_dir: str, model_type: str = "lstm",
                            max_samples: int | None = None, output_dir: str | None = None) -> DataFrame:
    """Score tickers with the serving forest or sequence model and write the predicted action and
    price back onto their clean panel rows (a written review table).

    Every ticker is scored unless `max_samples` asks for the `sample_tickers`
    choice. A sequence window's forecast lands on the row after the window
    (its target date); a forest prediction lands on the row it scored.
    """
    from panelspark.models import sequence as SQ
    from panelspark.operators import selection as SEL
    from panelspark.operators import windows as W

    clean = load_clean_panel(spark, base_dir)
    if max_samples is not None:
        chosen = SEL.sample_tickers(clean, max_samples).select("ticker")
        clean = clean.join(F.broadcast(chosen), "ticker", "left_semi")
    if model_type in ("random_forest", "rf"):
        model, _ = serving_forest(spark, base_dir)
        pred = RF.score(model, clean.select("ticker", "date", *RF.model_features(model))).select(
            "ticker", "date", "predicted_action", F.lit(None).cast("double").alias("predicted_price")
        )
    elif model_type == "lstm":
        model, _ = sequence_model(spark, base_dir)
        pred = SQ.score_ends(model, W.window_ends(clean)).select(
            "ticker", F.col("target_date").alias("date"), "predicted_action", "predicted_price"
        )
    else:
        raise ValueError(f"unknown model type: {model_type}")
    enriched = clean.select("ticker", "date", "close", "label").join(pred, ["ticker", "date"], "left").withColumn(
        "model_type", F.lit(model_type)
    )
    out = output_dir or job_dir(spark, "enriched_panel", _panel_tag(base_dir), model_type)
    return write_and_read(spark, enriched, out).select(*enriched.columns)


def feature_alignment(spark: SparkSession, base_dir: str, expected: list[str] | None = None) -> DataFrame:
    """Which expected model features the panel holds, and with a numeric type, in training order.

    Only the stored schema is read (file footers), never the rows.
    """
    schema = spark.read.parquet(table_path(base_dir, "featured_quotes")).schema
    types = {f.name: f.dataType for f in schema.fields}
    rows = []
    for i, f in enumerate(expected or FEATURES):
        present = f in types
        numeric = present and isinstance(types[f], T.NumericType)
        rows.append((f, i + 1, present, numeric, present and numeric))
    return spark.createDataFrame(rows, "feature string, position int, present boolean, numeric boolean, usable boolean")


def check_alignment(alignment: DataFrame) -> list[str]:
    """Strict scoring: fail listing the expected features that are not usable; else the usable ones in order."""
    rows = sorted(alignment.collect(), key=lambda r: r["position"])
    bad = [r["feature"] for r in rows if not r["usable"]]
    if bad:
        raise ValueError("features not usable for scoring: " + ", ".join(bad))
    return [r["feature"] for r in rows]


def sequence_training_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and validation loss of the newest saved sequence model after every epoch."""
    _, path = sequence_model(spark, base_dir)
    return spark.read.parquet(f"{path}/history").select("epoch", "loss", "val_loss")


def config_from_request(payload: str | dict):
    """A typed run configuration from a training request's JSON configuration.

    Keys and value ranges follow `training_config_validate`; a request that
    breaks a rule, or names a setting that these models don't have, is rejected
    before anything runs.
    """
    import json

    from panelspark.models import sequence as SQ

    text = payload if isinstance(payload, str) else json.dumps(payload)
    def reasons(payloads: dict[str, str]) -> dict[str, str]:
        requests = SparkSession.active().createDataFrame(list(payloads.items()), "request_id string, request_payload string")
        return {r["request_id"]: r["reason"] for r in TR.validate_config(requests).where("not valid").collect()}

    if reason := reasons({"": text}).get(""):
        if reason == "no_payload":
            raise ValueError("training request rejected: it is no JSON object")
        # each setting is judged alone, to tell which ones are wrong
        wrong = reasons({k: json.dumps({k: v}) for k, v in json.loads(text).items()})
        raise ValueError("training request rejected: " + ", ".join(f"{k} ({why})" for k, why in sorted(wrong.items())))
    conf = json.loads(text)
    model_type = conf.get("model_type", "random_forest")
    forest = model_type in ("random_forest", "rf")
    idle = ["epochs", "batch_size", "lr", "lookback", "horizon", "units", "dropout"] if forest else ["n_jobs", "dropout"]
    if named := [k for k in idle if k in conf]:
        raise ValueError(f"training request rejected: no effect on this model: {', '.join(named)}")
    common = {k: conf[k] for k in ("test_size", "val_size") if k in conf}
    if forest:
        extra = {"parallelism": conf["n_jobs"]} if "n_jobs" in conf else {}
        return "random_forest", RF.ForestConfig(**common, **extra)
    mapping = {"lookback": "lookback", "horizon": "horizon", "units": "units", "epochs": "epochs",
               "batch_size": "batch_size", "lr": "learning_rate"}
    return "lstm", SQ.SequenceConfig(**common, **{v: conf[k] for k, v in mapping.items() if k in conf})


RUN_SCHEMA = ("model_type string, model_path string, loaded_rows bigint, samples bigint, buy bigint, sell bigint, hold bigint, "
              "train_rows bigint, validation_rows bigint, test_rows bigint, "
              + ", ".join(f"{d}_{m} double" for d in ("validation", "test") for m in ("accuracy", "macro_f1", "weighted_f1", "r2")))


def run_pipeline(spark: SparkSession, base_dir: str,
                 requests: Sequence[str | dict] = ({"model_type": "rf"}, {"model_type": "lstm"}),
                 clean: DataFrame | None = None, splits: dict[str, DataFrame] | None = None) -> DataFrame:
    """Complete training runs, one per request: load, clean, label, split, train, evaluate, log and save.

    All requests are checked before anything is loaded. A caller that has the
    cleaned and labelled panel already passes it as `clean`, and its own splits as
    `splits`, by model family (random_forest, lstm). Returns a row per run with what
    its stages produced.
    """
    configs = [config_from_request(r) for r in requests]
    loaded = (read_panel(spark, base_dir) if clean is None else clean).count()
    rows = []
    for kind, cfg in configs:
        forest = kind == "random_forest"
        run = (forest_run if forest else sequence_run)(spark, base_dir, cfg, clean=clean, split=(splits or {}).get(kind))
        count = lambda column, value: F.count_if(F.col(column) == value)
        sizes = run.split.agg(F.count("*"), *[count(run.label, a) for a in ACTIONS],
                              *[count("split", part) for part in ("train", "validation", "test")]).first()
        report = {(r["dataset_type"], r["label"]): r.asDict() for r in run.report.collect()}
        of = lambda part, label, score: report.get((part, label), {}).get(score)
        scores = [of(part, *which) for part in ("validation", "test") for which in (
            ("macro avg", "accuracy"), ("macro avg", "f1"), ("weighted avg", "f1"), ("macro avg", "r2"))]
        rows.append(("rf" if forest else "lstm", run.path, loaded, *sizes, *scores))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def whole_evaluation_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evaluation log of the change feed and of our own training runs together."""
    feed = read_table(spark, base_dir, "evaluation_events")
    own = spark.read.schema(feed.schema).parquet(evaluation_events_dir(spark, base_dir))
    return EV.apply_events(feed.unionByName(own))


def training_results_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest forest and sequence runs as the evaluation log holds them, per split, beside the
    best accuracy that the change feed has logged for that split."""
    _trained_forest(spark, base_dir)
    sequence_model(spark, base_dir)
    own = spark.read.parquet(evaluation_events_dir(spark, base_dir)).filter(F.col("op") == "save")
    newest = own.filter(F.col("model_name").isin("random_forest", "sequence_mlp")).groupBy("model_name", "dataset_type").agg(
        F.max_by("evaluation_id", "event_time").alias("evaluation_id"))
    v = parse_json("metrics_json")
    number = lambda path: F.try_variant_get(v, path, "double")
    logged = whole_evaluation_log(spark, base_dir).join(newest.select("evaluation_id"), "evaluation_id", "left_semi").select(
        F.when(F.col("model_name") == "random_forest", "rf").otherwise("lstm").alias("model_type"),
        "dataset_type", "evaluation_id", "model_name",
        F.try_variant_get(v, "$.confusion_matrix", "array<array<bigint>>").alias("confusion_matrix"),
        number("$.accuracy").alias("accuracy"),
        number("$['macro avg']['f1-score']").alias("macro_f1"),
        number("$['weighted avg']['f1-score']").alias("weighted_f1"),
        *[number(f"$.price_regression.{m}").alias(m) for m in ("mae", "rmse", "mape", "r2")],
    )
    feed = EV.apply_events(read_table(spark, base_dir, "evaluation_events"))
    best = feed.groupBy("dataset_type").agg(F.max(EV.json_number(v, "$.accuracy")).alias("best_logged_accuracy"))
    return logged.join(best, "dataset_type", "left").select(*logged.columns, "best_logged_accuracy")
