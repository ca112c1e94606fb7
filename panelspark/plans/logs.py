"""Jobs over the service logs: evaluation change feed, training requests, epochs, API activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import activity as A
from panelspark.operators import evaluation_log as EV
from panelspark.operators import evaluation_store as ST
from panelspark.operators import training_log as TR
from panelspark.session import job_dir, latest_snapshot, write_and_read, write_by_part
from panelspark.sources.tables import read_table, table_path


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "evaluation_events")


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.apply_events(_events(spark, base_dir))


def evaluation_log_apply(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The evaluation log after applying every save, merge and delete of the change feed, written as a table."""
    log = _records(spark, base_dir)
    out = output_dir or job_dir(spark, "evaluation_log", table_path(base_dir, "evaluation_events"))
    return write_and_read(spark, log, out).select(*EV.RECORD_COLUMNS)


def evaluation_log_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evaluation log, stored by model. Only events that are new since the last call are applied,
    and the log is written anew only if there are any."""
    feed = table_path(base_dir, "evaluation_events")
    store = job_dir(spark, "evaluation_store", feed)
    ST.refresh(spark, feed, store)
    out = f"{store}/by_model/{ST.version(spark, store)}"
    if written := latest_snapshot(spark, out):
        return spark.read.parquet(written)
    return write_by_part(ST.stored_log(spark, store), "model_name", out, EV.MODEL_PARTS)


def evaluation_lookup(spark: SparkSession, base_dir: str, evaluation_ids: list[str] | None = None,
                      models: DataFrame | None = None) -> DataFrame:
    """Evaluation records by id and by model name (one column of distinct names); without lists, all of them."""
    return EV.lookup(evaluation_log_by_model(spark, base_dir), evaluation_ids, models)


def serving_sequence_evaluations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation records of all sequence models that have answered requests."""
    answered = read_table(spark, base_dir, "prediction_log").where(F.col("model_type") == "lstm")
    return evaluation_lookup(spark, base_dir, models=answered.select("model_name").distinct())


def evaluation_metrics_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen flat metric columns from each live evaluation's saved report."""
    return EV.extract_metrics(EV.live_saves(_events(spark, base_dir)))


def evaluation_metrics_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long (metric, value) rows from each live evaluation's current metrics document."""
    return EV.long_metrics(_records(spark, base_dir))


def evaluation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: evaluation counts by split, latest time and mean accuracy and F1 scores."""
    ev = _events(spark, base_dir)
    return EV.summary(EV.apply_events(ev), EV.extract_metrics(EV.live_saves(ev)))


def latest_evaluation_per_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest live evaluation of each model with its split and accuracy."""
    ev = _events(spark, base_dir)
    return EV.latest_per_model(EV.apply_events(ev), EV.extract_metrics(EV.live_saves(ev)))


def evaluations_by_date(spark: SparkSession, base_dir: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Live evaluations whose evaluation time falls on UTC days start..end inclusive; a missing bound is open."""
    rec = _records(spark, base_dir)
    return rec.filter(TR.utc_range(F.col("evaluation_timestamp"), start, end)).select(
        "evaluation_id", "model_name", "dataset_type", "evaluation_timestamp", "visualization_path", "metrics_json"
    )


def evaluation_log_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail: every version of each evaluation record, what made it and how long it held."""
    return EV.versions(_events(spark, base_dir))


def model_degradation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, the newest validation accuracy, price R-squared and overfitting gap against the alert limits."""
    runs = TR.run_summary(read_table(spark, base_dir, "training_epochs")).join(
        _requests(spark, base_dir).select("request_id", "model_name", "request_timestamp"), "request_id")
    return EV.degradation_alerts(_records(spark, base_dir), runs)


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "training_requests")


def training_request_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: request totals, counts per status, latest request, mean run duration in seconds."""
    return TR.request_summary(_requests(spark, base_dir))


TRAINING_SUMMARY_SQL = """
SELECT model_name, count(*) AS total_requests,
  count(*) FILTER (WHERE status = 'pending') AS pending_count,
  count(*) FILTER (WHERE status = 'in_progress') AS in_progress_count,
  count(*) FILTER (WHERE status = 'completed') AS completed_count,
  count(*) FILTER (WHERE status = 'failed') AS failed_count,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count,
  max(request_timestamp) AS latest_request,
  avg((epoch_us(completed_at) - epoch_us(started_at)) / 1e6) AS avg_duration_seconds
FROM training_requests GROUP BY model_name
"""


def training_request_lookup(spark: SparkSession, base_dir: str, request_id: str | None = None,
                            model_name: str | None = None, status: str | None = None) -> DataFrame:
    """Training requests by id, model and/or status (exact matches; none given: all)."""
    return TR.lookup(_requests(spark, base_dir), request_id, model_name, status)


TRAINING_LOOKUP_ALL_SQL = "SELECT * FROM training_requests"


def training_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending and in-progress requests in request order."""
    return TR.queue(_requests(spark, base_dir))


TRAINING_QUEUE_SQL = """
SELECT request_id, model_name, status, request_timestamp, started_at,
  row_number() OVER (ORDER BY request_timestamp, request_id)::INTEGER AS queue_position
FROM training_requests WHERE status IN ('pending', 'in_progress')
"""


def training_requests_delete(spark: SparkSession, base_dir: str, request_ids: DataFrame | None = None) -> DataFrame:
    """Delete requests by id (by default all cancelled ones) and write the remaining request log."""
    requests = _requests(spark, base_dir)
    ids = requests.filter(F.col("status") == "cancelled") if request_ids is None else request_ids
    out = job_dir(spark, "training_requests", table_path(base_dir, "training_requests"))
    return write_and_read(spark, TR.without(requests, ids), out)


REQUESTS_AFTER_DELETE_SQL = """
SELECT * FROM training_requests WHERE request_id NOT IN (SELECT request_id FROM training_requests WHERE status = 'cancelled')
"""


def training_requests_by_date(spark: SparkSession, base_dir: str, start: str | None = None,
                              end: str | None = None) -> DataFrame:
    """Training requests made on UTC days start..end inclusive; a missing bound is open."""
    return TR.by_date(_requests(spark, base_dir), start, end)


def requests_by_date_sql(start: str, end: str) -> str:
    return f"""SELECT * FROM training_requests
WHERE CAST(timezone('UTC', request_timestamp) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"""


TRAINING_BY_DATE_SQL = "SELECT * FROM training_requests"


def latest_training_request_per_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent training request of each model."""
    return TR.latest_per_model(_requests(spark, base_dir))


LATEST_REQUEST_SQL = """
SELECT model_name, request_id, status, request_timestamp, started_at, completed_at FROM training_requests
WHERE model_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY request_timestamp DESC, request_id DESC) = 1
"""


def training_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: final and best losses and the overfitting gap, resumed epochs superseding earlier logs."""
    return TR.run_summary(read_table(spark, base_dir, "training_epochs"))


RUN_SUMMARY_SQL = """
WITH e AS (
  SELECT * FROM training_epochs
  QUALIFY row_number() OVER (PARTITION BY request_id, epoch ORDER BY logged_at DESC) = 1
),
last AS (
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY epoch DESC) = 1
),
agg AS (
  SELECT request_id, count(*)::INTEGER AS epochs, max(epoch)::INTEGER AS last_epoch,
    min(val_loss) FILTER (WHERE NOT isnan(val_loss)) AS best_val_loss
  FROM e GROUP BY request_id
)
SELECT a.request_id, a.epochs, a.last_epoch, l.loss AS final_train_loss, l.val_loss AS final_val_loss,
  a.best_val_loss, l.val_loss - l.loss AS overfitting_gap
FROM agg a JOIN last l USING (request_id)
"""


def training_config_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept a training request only if its configuration has known keys and in-range values."""
    return TR.validate_config(_requests(spark, base_dir))


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_activity")


def activity_endpoint_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily calls, errors, error rate and distinct error messages per endpoint."""
    return A.endpoint_daily(_activity(spark, base_dir))


ENDPOINT_DAILY_SQL = """
SELECT endpoint, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS calls,
  count(*) FILTER (WHERE status = 'error') AS errors,
  count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate,
  count(DISTINCT error_message) AS distinct_errors
FROM api_activity GROUP BY ALL
"""


def activity_predict_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested ticker and model type: prediction calls, failures and answered actions."""
    return A.predict_requests(_activity(spark, base_dir))


PREDICT_REQUESTS_SQL = """
WITH c AS (
  SELECT upper(regexp_replace(json_extract_string(try_cast(request_payload AS JSON), '$.ticker'), '^\\s+|\\s+$', '', 'g')) AS ticker,
    json_extract_string(try_cast(request_payload AS JSON), '$.model_type') AS model_type,
    json_extract_string(try_cast(response_payload AS JSON), '$.prediction') AS pred, status
  FROM api_activity WHERE endpoint = 'predict_handler'
)
SELECT ticker, model_type, count(*) AS requests, count(*) FILTER (WHERE status = 'error') AS errors,
  count(*) FILTER (WHERE pred = 'buy') AS buy, count(*) FILTER (WHERE pred = 'sell') AS sell,
  count(*) FILTER (WHERE pred = 'hold') AS hold
FROM c GROUP BY ALL
"""


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: accuracy its evaluations reported beside the accuracy its served predictions achieved."""
    from panelspark.plans import predictions as PP

    logged = evaluation_summary(spark, base_dir).select(
        "model_name", F.col("total_evaluations").alias("logged_evaluations"),
        F.col("avg_accuracy").alias("logged_avg_accuracy"),
    )
    served = PP.prediction_class_report(spark, base_dir).filter(F.col("label") == "macro avg").select(
        "model_name", F.col("support").alias("served_pairs"), F.col("accuracy").alias("served_accuracy")
    )
    j = logged.join(served, logged["model_name"].eqNullSafe(served["model_name"]), "full")
    return j.select(
        F.coalesce(logged["model_name"], served["model_name"]).alias("model_name"),
        "logged_evaluations", "logged_avg_accuracy", "served_pairs", "served_accuracy",
        (F.col("served_accuracy") - F.col("logged_avg_accuracy")).alias("gap"),
    )
