import pytest
from pyspark.sql import functions as F

from panelspark.plans import quotes as Q
from panelspark.schema import FEATURES
from panelspark.sources.tables import MissingFeaturesError
from tests.oracle import assert_matches, explain_text

BASES = ["sf001", "odd"]


@pytest.mark.parametrize("base", BASES)
def test_label_distribution(spark, request, base):
    d = request.getfixturevalue(base)
    assert_matches(Q.label_distribution(spark, d), Q.LABEL_COUNTS_SQL, d)


@pytest.mark.parametrize("base", BASES)
def test_preprocess_label(spark, request, base):
    d = request.getfixturevalue(base)
    out = Q.quotes_preprocess_label(spark, d)
    assert_matches(out, Q.PROCESSED_PANEL_SQL, d)
    assert out.filter((F.col("target") == "buy_target") != F.col("buy_signal")).count() == 0


@pytest.mark.parametrize("base", BASES)
def test_curate(spark, request, base):
    d = request.getfixturevalue(base)
    out = Q.quotes_curate(spark, d)
    assert out.groupBy("ticker", "date").count().filter("count > 1").count() == 0
    keys_sql = Q.CURATED_PANEL_SQL.replace("SELECT *", "SELECT ticker, date, loaded_at")
    assert_matches(out.select("ticker", "date", "loaded_at"), keys_sql, d)
    raw = spark.read.parquet(f"{d}/featured_quotes.parquet")
    assert out.exceptAll(raw.select(*out.columns)).count() == 0
    # a rerun writes a new snapshot with the same rows
    again = Q.quotes_curate(spark, d)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_missing_feature_fails(spark, tmp_path, sf0001):
    df = spark.read.parquet(f"{sf0001}/featured_quotes.parquet").drop("macd", "close")
    df.write.parquet(str(tmp_path / "featured_quotes.parquet"))
    with pytest.raises(MissingFeaturesError) as e:
        Q.label_distribution(spark, str(tmp_path))
    assert "macd" in str(e.value) and "close" in str(e.value)


@pytest.mark.parametrize("base", BASES)
def test_weights_dates_profile(spark, request, base):
    d = request.getfixturevalue(base)
    assert_matches(Q.label_class_weights(spark, d), Q.CLASS_WEIGHTS_SQL, d)
    assert_matches(Q.panel_last_dates(spark, d), Q.LAST_DATES_SQL, d)
    assert_matches(Q.panel_range_scan(spark, d), Q.PANEL_LATEST_DAY_SQL, d)
    assert_matches(Q.quotes_quality_profile(spark, d), Q.QUALITY_PROFILE_SQL, d)
    assert_matches(Q.scoring_value_clip(spark, d), Q.SCORING_CLIP_SQL, d)
    assert_matches(Q.ticker_label_rates(spark, d), Q.LABEL_RATES_SQL, d)
    assert_matches(Q.latest_price(spark, d), Q.LATEST_PRICE_SQL, d)
    assert_matches(Q.ticker_window_counts(spark, d), Q.WINDOW_COUNTS_SQL, d)


def test_range_scan_params(spark, sf001):
    base = f"{sf001}"
    got = Q.panel_range_scan(spark, base, start="2020-01-01", end="2020-03-31", ticker="ALSP11")
    sql = """SELECT * FROM featured_quotes WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31'
             AND ticker = 'ALSP11'"""
    assert assert_matches(got, sql, base) > 0
    plan = explain_text(got)
    assert "PushedFilters" in plan and "EqualTo(ticker,ALSP11)" in plan


def test_profile_and_quantiles(spark, sf001):
    prof = Q.table_profile(spark, sf001).first()
    assert prof.column_count == 16 and prof.columns[:2] == ["ticker", "date"]
    q = Q.quotes_feature_quantiles(spark, sf001).collect()
    assert [r.feature for r in q] == FEATURES
    import duckdb

    for r in q:
        vals = sorted(
            v
            for (v,) in duckdb.sql(
                f"select {r.feature} from '{sf001}/featured_quotes.parquet' where isfinite({r.feature})"
            ).fetchall()
        )
        assert r.n == len(vals)
        for qq, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, "quantile must be a value of the column"
            assert min(abs(i - qq * len(vals)) for i in ranks) <= 0.001 * len(vals) + 1


def test_feature_alignment(spark, sf001, tmp_path):
    from panelspark.plans import models as M

    rows = M.feature_alignment(spark, sf001).collect()
    assert [r["feature"] for r in rows] == FEATURES and all(r["usable"] for r in rows)
    assert M.check_alignment(M.feature_alignment(spark, sf001)) == FEATURES
    # a panel whose macd is text and whose close is missing
    df = spark.read.parquet(f"{sf001}/featured_quotes.parquet").withColumn("macd", F.col("macd").cast("string")).drop("close")
    df.write.parquet(str(tmp_path / "featured_quotes.parquet"))
    bad = {r["feature"]: r for r in M.feature_alignment(spark, str(tmp_path)).collect()}
    assert bad["macd"]["present"] and not bad["macd"]["numeric"] and not bad["close"]["present"]
    with pytest.raises(ValueError) as e:
        M.check_alignment(M.feature_alignment(spark, str(tmp_path)))
    assert "macd" in str(e.value) and "close" in str(e.value)
