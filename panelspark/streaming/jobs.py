"""Streaming jobs: activity log, payload landing, panel labelling, evaluation log, daily actions."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelspark.functions import normalize_action, utc_day
from panelspark.models import store
from panelspark.operators import evaluation_log as EV
from panelspark.operators import panel as P
from panelspark.plans import models as M
from panelspark.session import job_dir
from panelspark.sources import payloads as PL
from panelspark.sources.tables import check_features, table_path
from panelspark.streaming.common import (
    exists,
    file_sink,
    idempotent_batch_writer,
    read_stream,
    run_to_end,
)

VALID_STATUSES = ["success", "error"]


def activity_log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append API activity to a day-partitioned log as it arrives; bad statuses go to quarantine.

    Rows out of timestamp order are kept (no watermark drops anything); the
    file sink's commit log makes restarts exactly-once.
    """
    root = job_dir(spark, "activity_log", table_path(base_dir, "api_activity"))
    src = read_stream(spark, base_dir, "api_activity", max_files_per_trigger)
    ok = F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False))
    log = src.filter(ok).withColumn("day", utc_day("timestamp"))
    bad = src.filter(~ok)
    run_to_end(
        file_sink(log, f"{root}/log", f"{root}/_checkpoints/log", ["day"]),
        file_sink(bad, f"{root}/quarantine", f"{root}/_checkpoints/quarantine"),
    )
    return spark.read.parquet(f"{root}/log").select(
        "log_id", "endpoint", "request_payload", "response_payload", "status", "error_message", "timestamp", "day"
    )


def payload_stream_ingest(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land asset payloads continuously with the batch landing's parsing and quarantine."""
    root = job_dir(spark, "payload_stream", table_path(base_dir, "asset_payloads"))
    outcomes = PL.land_all(read_stream(spark, base_dir, "asset_payloads", max_files_per_trigger))
    run_to_end(file_sink(outcomes, f"{root}/outcomes", f"{root}/_checkpoints/outcomes", ["outcome"]))
    landed, _ = PL.split_outcomes(spark.read.parquet(f"{root}/outcomes"))
    return landed


def quotes_stream_label(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean and label each panel load as it arrives, appending to the processed table."""
    root = job_dir(spark, "processed_stream", table_path(base_dir, "featured_quotes"))
    src = read_stream(spark, base_dir, "featured_quotes", max_files_per_trigger)
    check_features(spark.read.parquet(table_path(base_dir, "featured_quotes")).columns)  # as stored, not as declared
    processed = P.preprocess(src)
    run_to_end(file_sink(processed, f"{root}/processed", f"{root}/_checkpoints/processed"))
    return spark.read.parquet(f"{root}/processed").select(*processed.columns)


# Events travel through the stream's state as JSON; this keeps their microseconds.
EVENT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def events_that_count(events: DataFrame) -> DataFrame:
    """Per evaluation id of a batch, all events so far that can still matter, as JSON `event`.

    Whatever arrives later, nothing before an id's newest save or delete changes
    its record again, so the state keeps that one and the merges since.
    """

    def remember(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {tuple(e) for e in json.loads(state.get[0])} if state.exists else set()
        for rows in batches:
            known.update(zip(*(rows[c].tolist() for c in ("at", "event_id", "op", "event"))))
        ordered = sorted(known)
        newest = max((i for i, e in enumerate(ordered) if e[2] in ("save", "delete")), default=0)
        state.update((json.dumps(ordered[newest:]),))
        yield pd.DataFrame({"event": [e[3] for e in ordered[newest:]]})

    return (
        events.select("evaluation_id", F.unix_micros("event_time").alias("at"), "event_id", "op",
                      F.to_json(F.struct(*events.columns), EVENT_JSON).alias("event"))
        .groupBy("evaluation_id")
        .applyInPandasWithState(remember, "event string", "events string", "update", GroupStateTimeout.NoTimeout)
    )


def evaluation_log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the evaluation log current from its change feed, applying every event once.

    The stream's state holds the events of each evaluation id that still count.
    Each micro-batch writes those of the ids it touched, makes their records
    anew and writes them as a new version (a deleted record as a tombstone), so
    late and repeated events are harmless and no history is read again. The
    current log is the newest version of each id.
    """
    root = job_dir(spark, "evaluation_log_stream", table_path(base_dir, "evaluation_events"))
    versions_dir = f"{root}/versions"
    ev_path, _ = idempotent_batch_writer(spark, f"{root}/events")
    ver_path, ver_done = idempotent_batch_writer(spark, versions_dir)
    src = read_stream(spark, base_dir, "evaluation_events", max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # written in every attempt, as this is what moves the state on; copies of a replay are collapsed below
        batch.write.mode("append").parquet(ev_path(batch_id))
        if ver_done(batch_id):
            return
        events = batch.sparkSession.read.schema("event string").parquet(ev_path(batch_id)).select(
            F.from_json("event", src.schema, EVENT_JSON).alias("e")).select("e.*")
        versions = events.select("evaluation_id").distinct().join(EV.apply_events(events), "evaluation_id", "left").select(
            *EV.RECORD_COLUMNS, F.col("saved_at").isNull().alias("deleted"), F.lit(batch_id).alias("version")
        )
        versions.write.mode("append").parquet(ver_path(batch_id))

    q = (
        events_that_count(src).writeStream.foreachBatch(apply_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/apply")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return current_evaluation_log(spark, versions_dir)


def current_evaluation_log(spark: SparkSession, versions_dir: str) -> DataFrame:
    """Newest version of each evaluation id, without deleted ones."""
    if not exists(spark, versions_dir):
        return spark.createDataFrame([], EV_LOG_SCHEMA)
    v = spark.read.parquet(versions_dir)
    best = v.groupBy("evaluation_id").agg(F.max_by(F.struct(*[c for c in EV.RECORD_COLUMNS if c != "evaluation_id"],
                                                             "deleted"), "version").alias("b"))
    return best.filter(~F.col("b.deleted")).select(
        "evaluation_id", *[F.col(f"b.{c}").alias(c) for c in EV.RECORD_COLUMNS if c != "evaluation_id"]
    )


EV_LOG_SCHEMA = (
    "evaluation_id string, model_name string, dataset_type string, evaluation_timestamp timestamp, "
    "visualization_path string, metrics_json string, saved_at timestamp"
)


def newest_windows(panel: DataFrame, lookback: int, features: list[str]) -> DataFrame:
    """Per ticker of a batch, its newest complete rows so far: (ticker, as_of_date, last_price, seq).

    The state holds the newest version of each of the ticker's days, as a restated
    row may drop out and let an older day move up; it grows with the calendar
    only. `seq` is NULL with fewer than `lookback` complete rows, and all is NULL without any.
    """
    width, close = 2 + len(features), 2 + features.index("close")

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # a row is the day, when it was loaded and the features; missing values are NaN
        known = [np.frombuffer(state.get[0]).reshape(-1, width)] if state.exists else []
        rows = np.vstack(known + [b[["day", "loaded", *features]].to_numpy(float) for b in batches])
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        rows = rows[np.append(rows[1:, 0] != rows[:-1, 0], True)]
        state.update((rows.tobytes(),))
        complete = rows[np.isfinite(rows).all(axis=1)]
        last = complete[-1] if len(complete) else None
        yield pd.DataFrame({
            "ticker": [key[0]], "day": [None if last is None else int(last[0])], "last_price": [None if last is None else last[close]],
            "seq": [complete[-lookback:, 2:].tolist() if len(complete) >= lookback else None]})

    rows = panel.where("ticker is not null").select("ticker", F.unix_date("date").alias("day"), F.unix_micros("loaded_at").alias("loaded"), *features)
    return rows.groupBy("ticker").applyInPandasWithState(
        update, "ticker string, day int, last_price double, seq array<array<double>>", "days binary", "update", GroupStateTimeout.NoTimeout
    ).select("ticker", F.date_from_unix_date("day").alias("as_of_date"), "last_price", "seq")


def sequence_score_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every ticker's sequence prediction current as panel rows arrive, late and restated ones included.

    Each batch scores the tickers that it touched and writes them as a new
    version. A new model begins a stream of its own, as it changes every score.
    """
    model, path = M.sequence_model(spark, base_dir)
    info = store.read_info(spark, path)
    root = job_dir(spark, "sequence_score_stream", table_path(base_dir, "featured_quotes"), path)
    win_path, _ = idempotent_batch_writer(spark, f"{root}/windows")
    score_path, scored = idempotent_batch_writer(spark, f"{root}/scores")
    windows = newest_windows(read_stream(spark, base_dir, "featured_quotes", max_files_per_trigger), int(info["lookback"]), info["features"])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        # written in every attempt, as this is what moves the state on
        batch.write.mode("append").parquet(win_path(batch_id))
        if not scored(batch_id):
            known = spark.read.schema(windows.schema).parquet(win_path(batch_id)).distinct()
            M.score_windows(model, known).withColumn("version", F.lit(batch_id)).write.mode("append").parquet(score_path(batch_id))

    run_to_end(windows.writeStream.foreachBatch(score_batch).outputMode("update").trigger(availableNow=True)
               .option("checkpointLocation", f"{root}/_checkpoints/scores").start())
    schema = M.score_windows(model, spark.createDataFrame([], windows.schema)).schema
    versions = spark.read.schema(f"{schema.toDDL()}, version long").parquet(f"{root}/scores/*") if exists(spark, f"{root}/scores") else \
        spark.createDataFrame([], f"{schema.toDDL()}, version long")
    newest = versions.groupBy("ticker").agg(F.max_by(F.struct(*schema.names[1:]), "version").alias("s"))
    return newest.select("ticker", "s.*").where("as_of_date is not null")


def prediction_stream_daily_actions(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of answered actions per model and UTC day from the prediction log stream.

    Repeated prediction ids are dropped by the streaming deduplication (state
    keyed by prediction id in the RocksDB state store, on disk); counts are
    kept in streaming aggregation state and each batch's updated counts are
    written as a new version. No watermark: late rows always count.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    root = job_dir(spark, "daily_actions_stream", table_path(base_dir, "prediction_log"))
    ver_path, ver_done = idempotent_batch_writer(spark, f"{root}/versions")
    src = read_stream(spark, base_dir, "prediction_log", max_files_per_trigger)
    counts = (
        src.dropDuplicates(["prediction_id"])
        .select("model_name", utc_day("requested_at").alias("day"),
                normalize_action("predicted_action", "none").alias("action"))
        .groupBy("model_name", "day", "action")
        .agg(F.count(F.lit(1)).alias("predictions"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not ver_done(batch_id):
            batch.withColumn("version", F.lit(batch_id)).write.mode("append").parquet(ver_path(batch_id))

    q = (
        counts.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/_checkpoints/counts")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    if not exists(spark, f"{root}/versions"):
        return spark.createDataFrame([], "model_name string, day date, action string, predictions bigint")
    v = spark.read.parquet(f"{root}/versions")
    w = Window.partitionBy("model_name", "day", "action")
    return v.withColumn("_v", F.max("version").over(w)).filter(F.col("version") == F.col("_v")).select(
        "model_name", "day", "action", "predictions"
    ).distinct()
