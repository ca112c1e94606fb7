"""The panel stored by ticker: same rows as computed anew, and no shuffle in the jobs that read it."""

import pytest

from panelspark.operators import panel as P
from panelspark.plans import quotes as Q
from panelspark.sources import bucketed as B
from panelspark.sources.tables import read_panel


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_same_rows(spark, sf0001):
    stored, computed = Q.load_clean_panel(spark, sf0001), P.clean_panel(read_panel(spark, sf0001))
    assert stored.columns == computed.columns
    assert stored.exceptAll(computed).isEmpty() and computed.exceptAll(stored).isEmpty()


def test_is_made_anew_when_files_change(spark, sf0001, tmp_path):
    panel = read_panel(spark, sf0001).where("ticker is not null")
    some, other = [r[0] for r in panel.select("ticker").distinct().limit(2).collect()]
    add = lambda ticker: panel.where(panel["ticker"] == ticker).write.mode("append").parquet(str(tmp_path / "featured_quotes.parquet"))
    tickers = lambda: {r[0] for r in Q.load_clean_panel(spark, str(tmp_path)).select("ticker").distinct().collect()}
    add(some)
    assert tickers() == tickers() == {some}
    add(other)
    assert tickers() == {some, other}


def test_another_session_finds_the_table(spark, tmp_path):
    rows = spark.range(100).selectExpr("cast(id % 7 as string) as ticker", "id as date")
    layout = str(tmp_path), "ticker", "date", 8
    assert B.read_bucketed(spark, *layout) is None
    B.write_bucketed(rows, *layout)
    spark.sql(f"DROP TABLE {B._name(B.latest_snapshot(spark, str(tmp_path)))}")  # external: the files stay
    again = B.read_bucketed(spark, *layout)
    assert again.count() == 100 and "Exchange" not in plan(again.groupBy("ticker").count())


@pytest.mark.parametrize("size,buckets", [(0, 8), (1, 8), (8 << 27, 8), ((8 << 27) + 1, 16), (100 << 40, 1 << 20)])
def test_number_of_buckets(size, buckets):
    assert B.buckets_for(size) == buckets
