"""Jobs over the prediction log: normalisation, truth matching, metrics, backfill and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import encode_action, normalize_action
from panelspark.operators import predictions as PR
from panelspark.operators import selection as SEL
from panelspark.operators import served as SV
from panelspark.plans.quotes import load_clean_panel
from panelspark.plans.sqlparts import CLEAN_PANEL_CTE
from panelspark.sources.tables import read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_log")


def action_normalize_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised action (buy / sell / hold / none) and class id of each logged prediction."""
    p = PR.unique_predictions(_log(spark, base_dir), "model_type", "predicted_action")
    act = normalize_action("predicted_action", "none")
    return p.select("prediction_id", "model_type", act.alias("action")).withColumn(
        "class_id", encode_action("action")
    )


ACTION_ENCODE_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
a AS (SELECT prediction_id, model_type, coalesce(replace(lower(predicted_action), '_target', ''), 'none') AS action FROM p)
SELECT prediction_id, model_type, action,
  CASE action WHEN 'buy' THEN 0 WHEN 'sell' THEN 1 WHEN 'hold' THEN 2 END::INTEGER AS class_id FROM a
"""


def prediction_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price forecast last_price * (1 + predicted_return) per logged prediction."""
    p = PR.unique_predictions(_log(spark, base_dir), "ticker", "as_of_date", "last_price", "predicted_return")
    return p.select(
        "prediction_id", "ticker", "as_of_date", "last_price", "predicted_return",
        (F.col("last_price") * (1 + F.col("predicted_return"))).alias("predicted_price"),
    )


PREDICTION_PRICE_SQL = """
SELECT DISTINCT ON (prediction_id) prediction_id, ticker, as_of_date, last_price, predicted_return,
  last_price * (1 + predicted_return) AS predicted_price FROM prediction_log
"""


def predicted_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and ticker: predictions with an action and their as-of date range."""
    p = PR.unique_predictions(
        _log(spark, base_dir).filter(F.col("predicted_action").isNotNull()), "model_name", "ticker", "as_of_date")
    return p.groupBy("model_name", "ticker").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.min("as_of_date").alias("first_as_of"),
        F.max("as_of_date").alias("last_as_of"),
    )


PREDICTED_TICKERS_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
SELECT model_name, ticker, count(*) AS predictions, min(as_of_date) AS first_as_of, max(as_of_date) AS last_as_of
FROM p WHERE predicted_action IS NOT NULL GROUP BY model_name, ticker
"""


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.truth_pairs(_log(spark, base_dir), load_clean_panel(spark, base_dir))


def prediction_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, the nine (true, predicted) counts of logged predictions vs the rule label that followed."""
    return PR.confusion(_pairs(spark, base_dir)).select("model_name", "true_label", "predicted_label", "count")


PAIRS_CTE = f"""{CLEAN_PANEL_CTE.strip()},
p AS (
  SELECT * , replace(lower(predicted_action), '_target', '') AS action
  FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
),
pairs AS (
  SELECT p.model_name, p.model_type, p.ticker, p.as_of_date, p.action, c.label AS true_label,
         p.prob_buy, p.prob_sell, p.prob_hold
  FROM p JOIN clean c ON c.ticker = p.ticker AND c.date = p.as_of_date
  WHERE p.model_type = 'random_forest' AND p.action IN ('buy', 'sell', 'hold')
  UNION ALL
  SELECT p.model_name, p.model_type, p.ticker, p.as_of_date, p.action,
    (SELECT arg_min(c.label, c.date) FROM clean c WHERE c.ticker = p.ticker AND c.date > p.as_of_date) AS true_label,
    p.prob_buy, p.prob_sell, p.prob_hold
  FROM p WHERE p.model_type = 'lstm' AND p.action IN ('buy', 'sell', 'hold')
),
evaluated AS (SELECT * FROM pairs WHERE true_label IS NOT NULL),
cells AS (
  SELECT m.model_name, t.true_label, q.predicted_label
  FROM (SELECT DISTINCT model_name FROM evaluated) m,
       (VALUES ('buy'), ('sell'), ('hold')) t(true_label),
       (VALUES ('buy'), ('sell'), ('hold')) q(predicted_label)
),
confusion AS (
  SELECT c.model_name, c.true_label, c.predicted_label, count(e.model_name) AS count
  FROM cells c LEFT JOIN evaluated e
    ON e.model_name = c.model_name AND e.true_label = c.true_label AND e.action = c.predicted_label
  GROUP BY ALL
)"""

CONFUSION_SQL = f"WITH {PAIRS_CTE}\nSELECT * FROM confusion"

CLASS_REPORT_SQL = f"""
WITH {PAIRS_CTE},
per AS (
  SELECT model_name, a.label,
    sum(count) FILTER (WHERE true_label = a.label AND predicted_label = a.label) AS tp,
    sum(count) FILTER (WHERE predicted_label = a.label) AS pp,
    sum(count) FILTER (WHERE true_label = a.label) AS sup
  FROM confusion, (VALUES ('buy'), ('sell'), ('hold')) a(label) GROUP BY model_name, a.label
),
pr AS (
  SELECT model_name, label, sup,
    CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS precision,
    CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS recall
  FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM pr),
tot AS (
  SELECT model_name, sum(count) AS total, sum(count) FILTER (WHERE true_label = predicted_label) AS hit
  FROM confusion GROUP BY model_name
)
SELECT f.model_name, label, precision, recall, f1, sup::BIGINT AS support,
  CASE WHEN total > 0 THEN hit / total ELSE 0 END AS accuracy
FROM f JOIN tot USING (model_name)
UNION ALL
SELECT f.model_name, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(total)::BIGINT,
  CASE WHEN any_value(total) > 0 THEN any_value(hit) / any_value(total) ELSE 0 END
FROM f JOIN tot USING (model_name) GROUP BY f.model_name
UNION ALL
SELECT f.model_name, 'weighted avg',
  CASE WHEN any_value(total) > 0 THEN sum(precision * sup) / any_value(total) ELSE 0 END,
  CASE WHEN any_value(total) > 0 THEN sum(recall * sup) / any_value(total) ELSE 0 END,
  CASE WHEN any_value(total) > 0 THEN sum(f1 * sup) / any_value(total) ELSE 0 END,
  any_value(total)::BIGINT,
  CASE WHEN any_value(total) > 0 THEN any_value(hit) / any_value(total) ELSE 0 END
FROM f JOIN tot USING (model_name) GROUP BY f.model_name
"""


def prediction_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: precision, recall, F1, support per class, macro / weighted averages and accuracy."""
    return PR.class_report(PR.confusion(_pairs(spark, base_dir)))


def model_ab_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two versions of a model type by what they served: differences of accuracy and F1 with their 95 % intervals."""
    return SV.ab_test(_pairs(spark, base_dir))


def signal_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and day, what its buy and sell signals gained by the next trading day, beside the market."""
    return SV.backtest(_log(spark, base_dir), load_clean_panel(spark, base_dir))


BACKTEST_SQL = f"""
WITH {CLEAN_PANEL_CTE.strip()},
following AS (
  SELECT ticker, date, lead(date) OVER w AS next_date, CASE WHEN close <> 0 THEN lead(close) OVER w / close - 1 END AS ret
  FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
market AS (SELECT date, avg(ret) AS market FROM following WHERE ret IS NOT NULL GROUP BY date),
p AS (SELECT DISTINCT ON (prediction_id) *, replace(lower(predicted_action), '_target', '') AS action FROM prediction_log),
first AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY model_name, ticker, as_of_date ORDER BY requested_at, prediction_id) = 1
),
daily AS (
  SELECT model_name, as_of_date, count(*) FILTER (WHERE action = 'buy') AS buys, count(*) FILTER (WHERE action = 'sell') AS sells,
    avg(CASE action WHEN 'buy' THEN ret ELSE -ret END) AS gain
  FROM first JOIN following f ON f.ticker = first.ticker AND f.date = as_of_date
  WHERE action IN ('buy', 'sell') AND ret IS NOT NULL AND CAST(timezone('UTC', requested_at) AS DATE) <= next_date
  GROUP BY ALL
)
SELECT model_name, as_of_date, buys, sells, gain, sum(gain) OVER (PARTITION BY model_name ORDER BY as_of_date) AS total_gain, market
FROM daily JOIN market ON market.date = as_of_date
"""


def action_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and action, the probability threshold with the best F1 so far, tested on later predictions."""
    return SV.best_thresholds(_pairs(spark, base_dir))


THRESHOLDS_SQL = f"""
WITH {PAIRS_CTE},
whole AS (
  SELECT * FROM evaluated WHERE NOT isnan(prob_buy) AND NOT isnan(prob_sell) AND NOT isnan(prob_hold)
),
days AS (
  SELECT model_name, as_of_date, sum(count(*)) OVER (PARTITION BY model_name ORDER BY as_of_date) AS so_far,
    sum(count(*)) OVER (PARTITION BY model_name) AS total
  FROM whole GROUP BY model_name, as_of_date
),
cuts AS (SELECT model_name, min(as_of_date) AS cut_date FROM days WHERE so_far * 10 >= total * 6 GROUP BY model_name),
asked AS (
  SELECT model_name, cut_date, as_of_date > cut_date AS later, label, true_label = label AS t, action = label AS plain,
    CASE label WHEN 'buy' THEN prob_buy WHEN 'sell' THEN prob_sell ELSE prob_hold END AS p
  FROM whole JOIN cuts USING (model_name), (VALUES ('buy'), ('sell'), ('hold')) l(label)
),
steps AS (SELECT model_name, label, p, count(*) AS n, count(*) FILTER (WHERE t) AS hits FROM asked WHERE NOT later GROUP BY ALL),
scored AS (
  SELECT model_name, label, p, 2 * sum(hits) OVER down / (sum(n) OVER down + sum(hits) OVER (PARTITION BY model_name, label)) AS f1
  FROM steps WINDOW down AS (PARTITION BY model_name, label ORDER BY p DESC)
),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY model_name, label ORDER BY f1 DESC, p DESC) = 1),
counts AS (
  SELECT model_name, label, cut_date, best.p AS threshold, best.f1 AS past_f1, count(*) FILTER (WHERE later) AS later_pairs,
    count(*) FILTER (WHERE later AND t) AS pos,
    count(*) FILTER (WHERE later AND asked.p >= best.p) AS yes, count(*) FILTER (WHERE later AND t AND asked.p >= best.p) AS hits,
    count(*) FILTER (WHERE later AND plain) AS plain_yes, count(*) FILTER (WHERE later AND t AND plain) AS plain_hits
  FROM asked JOIN best USING (model_name, label) GROUP BY ALL
)
SELECT model_name, label, cut_date, threshold, past_f1, later_pairs,
  coalesce(hits / nullif(yes, 0), 0) AS precision, coalesce(hits / nullif(pos, 0), 0) AS recall,
  coalesce(2 * hits / nullif(yes + pos, 0), 0) AS f1,
  coalesce(plain_hits / nullif(plain_yes, 0), 0) AS plain_precision, coalesce(plain_hits / nullif(pos, 0), 0) AS plain_recall,
  coalesce(2 * plain_hits / nullif(plain_yes + pos, 0), 0) AS plain_f1
FROM counts
"""


def _return_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.return_pairs(_log(spark, base_dir), load_clean_panel(spark, base_dir))


def prediction_return_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: error of return forecasts and implied prices, beside a zero-return baseline."""
    return PR.return_metrics(_return_pairs(spark, base_dir))


RETURN_PAIRS_BODY = """
rp AS (
  SELECT p.model_name, p.model_type, p.predicted_return, c.close AS p0,
    (SELECT arg_min(n.close, n.date) FROM clean n WHERE n.ticker = p.ticker AND n.date > p.as_of_date) AS y
  FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log) p
  JOIN clean c ON c.ticker = p.ticker AND c.date = p.as_of_date
  WHERE p.predicted_return IS NOT NULL AND NOT isnan(p.predicted_return)
),
rpairs AS (SELECT * FROM rp WHERE y IS NOT NULL AND p0 <> 0)"""

RETURN_PAIRS_CTE = f"{CLEAN_PANEL_CTE.strip()},{RETURN_PAIRS_BODY}"

RETURN_METRICS_SQL = f"""
WITH {RETURN_PAIRS_CTE},
x AS (
  SELECT model_name, 'model' AS kind, p0, y, predicted_return AS r FROM rpairs
  UNION ALL SELECT model_name, 'zero_return', p0, y, 0.0 FROM rpairs
),
e AS (SELECT *, p0 * (1 + r) - y AS e FROM x)
SELECT model_name, kind, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
  avg(abs(e) / greatest(abs(y), 1e-8)) * 100 AS mape,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2,
  avg(abs((y / p0 - 1) - r)) AS return_mae
FROM e GROUP BY model_name, kind
"""


def prediction_focal_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sequence model: focal loss of action probabilities, return MSE and 20*focal + 50*MSE."""
    return PR.focal_loss(_pairs(spark, base_dir), _return_pairs(spark, base_dir))


FOCAL_LOSS_SQL = f"""
WITH {PAIRS_CTE},
{RETURN_PAIRS_BODY.strip()},
a AS (
  SELECT model_name,
    CASE true_label WHEN 'buy' THEN prob_buy WHEN 'sell' THEN prob_sell ELSE prob_hold END AS p
  FROM evaluated WHERE model_type = 'lstm' AND prob_buy IS NOT NULL AND prob_sell IS NOT NULL AND prob_hold IS NOT NULL
),
af AS (
  SELECT model_name, count(*) AS n_action,
    avg(CASE WHEN p = 0 THEN 'inf'::DOUBLE ELSE pow(1 - exp(ln(p)), 3) * -ln(p) END) AS focal_loss
  FROM a GROUP BY model_name
),
rf AS (
  SELECT model_name, count(*) AS n_return, avg(pow(predicted_return - (y / p0 - 1), 2)) AS return_mse
  FROM rpairs WHERE model_type = 'lstm' GROUP BY model_name
)
SELECT coalesce(af.model_name, rf.model_name) AS model_name, coalesce(n_action, 0) AS n_action, focal_loss,
  coalesce(n_return, 0) AS n_return, return_mse, 20 * focal_loss + 50 * return_mse AS multitask_loss
FROM af FULL JOIN rf ON af.model_name = rf.model_name
"""


def _model_or_default(preds: DataFrame, model_name: str | None) -> str | None:
    return model_name if model_name is not None else PR.most_logged_model(preds)


def prediction_backfill(spark: SparkSession, base_dir: str, model_name: str | None = None) -> DataFrame:
    """One model's predictions written onto the clean panel rows they forecast.

    Without `model_name`, the model with the most logged predictions is used.
    """
    preds = _log(spark, base_dir)
    m = _model_or_default(preds, model_name)
    return PR.backfill(preds, load_clean_panel(spark, base_dir), m).select(
        "ticker", "date", "close", "predicted_action", "as_of_date", "predicted_price"
    )


def diverse_tickers(spark: SparkSession, base_dir: str, model_name: str | None = None, k: int = 5) -> DataFrame:
    """Up to five tickers to display so that buy, sell and hold predictions each appear."""
    preds = _log(spark, base_dir)
    m = _model_or_default(preds, model_name)
    return SEL.diverse_tickers(PR.backfill(preds, load_clean_panel(spark, base_dir), m), k)


def action_series(
    spark: SparkSession, base_dir: str, model_name: str | None = None, tickers: list[str] | None = None
) -> DataFrame:
    """Chart rows for chosen tickers: close, predicted price and action, realised label.

    Without `tickers`, the tickers `diverse_tickers` picks for the model are used.
    """
    preds = _log(spark, base_dir)
    m = _model_or_default(preds, model_name)
    filled = PR.backfill(preds, load_clean_panel(spark, base_dir), m)
    if tickers is None:
        tickers = [r["ticker"] for r in SEL.diverse_tickers(filled).collect()]
    chosen = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    return filled.join(F.broadcast(chosen), "ticker", "left_semi").select(
        "ticker", "date", "close", "predicted_price",
        F.coalesce("predicted_action", F.lit("none")).alias("action"),
        F.col("label").alias("truth_label"),
    )


def sample_tickers(spark: SparkSession, base_dir: str, max_samples: int = 5, check_limit: int = 20) -> DataFrame:
    """Up to five tickers with enough clean history among the first twenty, to enrich with predictions."""
    return SEL.sample_tickers(load_clean_panel(spark, base_dir), max_samples, check_limit)


def backfill_sql(model_name: str) -> str:
    """Cross-check SQL of `prediction_backfill` for one model."""
    return f"""
WITH {CLEAN_PANEL_CTE.strip()},
p AS (
  SELECT *, replace(lower(predicted_action), '_target', '') AS action
  FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
  WHERE model_name = '{model_name}' AND predicted_action IS NOT NULL
),
t AS (
  SELECT p.*, CASE WHEN model_type = 'random_forest'
      THEN (SELECT c.date FROM clean c WHERE c.ticker = p.ticker AND c.date = p.as_of_date)
      ELSE (SELECT min(c.date) FROM clean c WHERE c.ticker = p.ticker AND c.date > p.as_of_date) END AS target_date,
    (SELECT c.close FROM clean c WHERE c.ticker = p.ticker AND c.date = p.as_of_date) * (1 + predicted_return) AS predicted_price
  FROM p WHERE model_type IN ('random_forest', 'lstm')
),
best AS (
  SELECT * FROM t WHERE target_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, target_date ORDER BY requested_at DESC, prediction_id DESC) = 1
)
SELECT c.ticker, c.date, c.close, b.action AS predicted_action, b.as_of_date, b.predicted_price
FROM clean c LEFT JOIN best b ON b.ticker = c.ticker AND b.target_date = c.date
"""
