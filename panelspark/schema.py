"""Column names, types and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 panel features, in the order models are trained on them.
FEATURES = [
    "rolling_volatility_5",
    "moving_avg_10",
    "macd",
    "rsi_14",
    "volume_change",
    "avg_volume_10",
    "best_buy_sell_spread",
    "close_to_best_buy",
    "price_momentum_5",
    "high_breakout_20",
    "bollinger_upper",
    "stochastic_14",
    "close",
]

# Largest finite float32; scoring inputs are clipped to +-this value.
FLOAT32_MAX = 3.4028234663852886e38

# Class ids of the three actions, as the models encode them.
ACTION_IDS = {"buy": 0, "sell": 1, "hold": 2}
ACTIONS = ["buy", "sell", "hold"]

PANEL_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("loaded_at", T.TimestampType())]
)

PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]

ASSET_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("predicted_action", T.StringType()),
        T.StructField("prob_buy", T.DoubleType()),
        T.StructField("prob_sell", T.DoubleType()),
        T.StructField("prob_hold", T.DoubleType()),
        T.StructField("predicted_return", T.DoubleType()),
        T.StructField("last_price", T.DoubleType()),
    ]
)

API_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_payload", T.StringType()),
        T.StructField("response_payload", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TRAINING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("request_timestamp", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("request_payload", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

TRAINING_EPOCHS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("val_f1", T.DoubleType()),
        T.StructField("val_mae", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

EVALUATION_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("evaluation_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("dataset_type", T.StringType()),
        T.StructField("evaluation_timestamp", T.TimestampType()),
        T.StructField("visualization_path", T.StringType()),
        T.StructField("metrics_json", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "featured_quotes": PANEL_SCHEMA,
    "asset_payloads": ASSET_PAYLOADS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "api_activity": API_ACTIVITY_SCHEMA,
    "training_requests": TRAINING_REQUESTS_SCHEMA,
    "training_epochs": TRAINING_EPOCHS_SCHEMA,
    "evaluation_events": EVALUATION_EVENTS_SCHEMA,
}
