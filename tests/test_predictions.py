import pytest
from pyspark.sql import functions as F

from panelspark.plans import predictions as PP
from tests.oracle import assert_matches

BASES = ["sf001", "odd"]


@pytest.mark.parametrize("base", BASES)
def test_prediction_jobs_match_sql(spark, request, base):
    d = request.getfixturevalue(base)
    assert_matches(PP.action_normalize_encode(spark, d), PP.ACTION_ENCODE_SQL, d)
    assert_matches(PP.prediction_price(spark, d), PP.PREDICTION_PRICE_SQL, d)
    assert_matches(PP.predicted_tickers(spark, d), PP.PREDICTED_TICKERS_SQL, d)
    assert assert_matches(PP.prediction_confusion(spark, d), PP.CONFUSION_SQL, d) > 0
    assert_matches(PP.prediction_class_report(spark, d), PP.CLASS_REPORT_SQL, d)
    assert assert_matches(PP.prediction_return_metrics(spark, d), PP.RETURN_METRICS_SQL, d, rel=1e-7) > 0
    assert_matches(PP.prediction_focal_loss(spark, d), PP.FOCAL_LOSS_SQL, d, rel=1e-7)


@pytest.mark.parametrize("base", BASES)
def test_backfill_and_series(spark, request, base):
    d = request.getfixturevalue(base)
    for m in ("lstm_mtl_v3", "rf_tuned"):
        got = PP.prediction_backfill(spark, d, m)
        assert_matches(got, PP.backfill_sql(m), d)
    div = PP.diverse_tickers(spark, d, "lstm_mtl_v3").collect()
    assert 1 <= len(div) <= 5 and [r["rank"] for r in div] == list(range(1, len(div) + 1))
    assert len({r["ticker"] for r in div}) == len(div)
    series = PP.action_series(spark, d, "lstm_mtl_v3", [div[0]["ticker"], "NOPE9"])
    assert series.select("ticker").distinct().count() == 1
    assert series.filter(F.col("action").isNull()).count() == 0


def test_sample_tickers(spark, sf001):
    got = PP.sample_tickers(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 5
    assert all(r["valid"] for r in got)
    tickers = [r["ticker"] for r in got]
    assert tickers == sorted(tickers)


def test_encode_rejects_unknown(spark):
    from panelspark.functions import encode_action

    df = spark.createDataFrame([("buy",), ("maybe",)], "action string")
    with pytest.raises(Exception) as e:
        df.select(encode_action("action")).collect()
    assert "maybe" in str(e.value)
