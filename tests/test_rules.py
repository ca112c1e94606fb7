"""Rules that small made-up tables show more clearly than the sample tables do."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from panelspark.operators import predictions as PR
from panelspark.operators import split as SP
from panelspark.operators import windows as W
from panelspark.plans import logs as L
from panelspark.schema import FEATURES, TABLE_SCHEMAS
from panelspark.sources.tables import MissingFeaturesError
from panelspark.streaming import jobs as SJ
from tests.oracle import assert_matches, explain_text

UTC = dt.timezone.utc


def clean_rows(spark, days, value=lambda i: 0.4, ticker="AAAA3"):
    rows = [(ticker, dt.date(2021, 1, 1) + dt.timedelta(days=i), *[float(value(i))] * len(FEATURES), ["buy", "sell", "hold"][i % 3]) for i in range(days)]
    return spark.createDataFrame(rows, "ticker string, date date, " + ", ".join(f"{f} double" for f in FEATURES) + ", label string")


@pytest.fixture
def far_future(spark, tmp_path):
    at = dt.datetime(2030, 5, 1, 12, tzinfo=UTC)
    request = spark.createDataFrame([("r1", "m", "pending", at, None, None, None, None), ("r2", "m", "cancelled", at, None, None, None, None)], TABLE_SCHEMAS["training_requests"])
    request.write.parquet(f"{tmp_path}/training_requests.parquet")
    fields = {"event_id": 1, "evaluation_id": "e1", "op": "save", "model_name": "m", "dataset_type": "test", "evaluation_timestamp": at, "metrics_json": "{}", "event_time": at}
    other = fields | {"event_id": 2, "evaluation_id": "e2", "evaluation_timestamp": None}
    schema = TABLE_SCHEMAS["evaluation_events"]
    names = spark.createDataFrame([], schema).columns
    spark.createDataFrame([tuple(x.get(n) for n in names) for x in (fields, other)], schema).write.parquet(f"{tmp_path}/evaluation_events.parquet")
    return str(tmp_path)


def test_date_ranges_are_open_unless_given(spark, far_future):
    assert {r["request_id"] for r in L.training_requests_by_date(spark, far_future, start="2030-05-01").collect()} == {"r1", "r2"}
    assert L.training_requests_by_date(spark, far_future).count() == 2
    assert L.training_requests_by_date(spark, far_future, end="2030-04-30").count() == 0
    assert [r["evaluation_id"] for r in L.evaluations_by_date(spark, far_future).collect()] == ["e1"]


def test_deleted_requests(spark, far_future, odd):
    assert [r["request_id"] for r in L.training_requests_delete(spark, far_future).collect()] == ["r1"]
    assert L.training_requests_delete(spark, far_future, spark.createDataFrame([("r1",), ("r1",), ("none",)], "request_id string")).first()["request_id"] == "r2"
    assert_matches(L.training_requests_delete(spark, odd), L.REQUESTS_AFTER_DELETE_SQL, odd)


def test_newest_window_only(spark):
    df = clean_rows(spark, 50, lambda i: i).union(clean_rows(spark, 31, ticker="SHRT3"))
    rows = W.latest_windows(df).collect()
    assert [(r["ticker"], r["end_date"], r["last_price"]) for r in rows] == [("AAAA3", dt.date(2021, 2, 19), 49.0)]
    assert [x[0] for x in rows[0]["seq"]] == list(range(18, 50))


def test_prediction_dates_far_before_the_panel(spark):
    names = spark.createDataFrame([], TABLE_SCHEMAS["prediction_log"]).columns
    one = {"requested_at": dt.datetime(2021, 1, 1, tzinfo=UTC), "model_name": "m", "model_type": "lstm", "ticker": "AAAA3", "predicted_action": "buy"}
    rows = [one | {"prediction_id": i, "as_of_date": d} for i, d in enumerate([dt.date(1, 1, 1), dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 5)])]
    log = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows * 2], TABLE_SCHEMAS["prediction_log"])
    got = PR.truth_pairs(log, clean_rows(spark, 5)).collect()
    assert {r["prediction_id"]: r["true_label"] for r in got} == {0: "buy", 1: "buy", 2: "sell"}
    assert PR.day_map(clean_rows(spark, 5)).count() == 6


def test_only_used_columns_of_the_prediction_log_are_read(spark, odd):
    from panelspark.plans import predictions as PP

    scans = [x for x in explain_text(PP.predicted_tickers(spark, odd)).splitlines() if x.startswith("ReadSchema")]
    assert scans and all("prob_buy" not in x and "last_price" not in x for x in scans)


def test_draws_are_with_replacement_and_even(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") < 2900, "hold").when(F.col("id") < 2990, "buy").otherwise("sell").alias("y"))
    rows = SP.balanced_copies(df, "y", ["id"]).collect()
    totals = {y: sum(r["copies"] for r in rows if r["y"] == y) for y in ("buy", "sell", "hold")}
    assert totals == {"buy": 1000, "sell": 1000, "hold": 1000}
    assert max(r["copies"] for r in rows if r["y"] == "hold") > 1
    assert SP.balanced_copies(df.limit(0), "y", ["id"]).count() == 0


def test_stream_names_missing_features(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/featured_quotes.parquet").drop("macd").write.parquet(f"{tmp_path}/featured_quotes.parquet")
    with pytest.raises(MissingFeaturesError, match="macd"):
        SJ.quotes_stream_label(spark, str(tmp_path))


def test_last_versions_are_the_log(spark, odd):
    import json

    def read(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return text

    rows = L.evaluation_log_versions(spark, odd).collect()
    last = {r["evaluation_id"]: r for r in rows if r["valid_to"] is None and r["op"] != "delete"}
    log = {r["evaluation_id"]: r for r in L.evaluation_log_apply(spark, odd).collect()}
    assert last.keys() == log.keys()
    for i, r in log.items():
        assert read(last[i]["metrics_json"]) == read(r["metrics_json"])
        assert [last[i][c] for c in ("model_name", "dataset_type", "evaluation_timestamp")] == [r[c] for c in ("model_name", "dataset_type", "evaluation_timestamp")]
    for i in {r["evaluation_id"] for r in rows}:
        mine = sorted((r for r in rows if r["evaluation_id"] == i), key=lambda r: r["version"])
        assert [r["version"] for r in mine] == list(range(1, len(mine) + 1))
        assert [r["valid_to"] for r in mine[:-1]] == [r["event_time"] for r in mine[1:]]
