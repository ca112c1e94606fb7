"""Per-ticker sequence operators on the clean panel.

Every operator uses the same window specification, partitioned by ticker and
ordered by date, so Catalyst plans one hash exchange and one sort for all of
them. A ticker's partition holds at most one row per trading day, so it is
bounded by the calendar (about 250 rows a year) however many tickers the panel
holds: the data grows in the number of partitions, not in their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.schema import FEATURES

LOOKBACK = 32
HORIZON = 1


def ticker_order() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def forward_returns(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per clean row: its label, the next row's label and the return `horizon` rows ahead."""
    w = ticker_order()
    fut = F.lead("close", horizon).over(w)
    return clean.select(
        "ticker",
        "date",
        "close",
        "label",
        F.lead("label", 1).over(w).alias("next_label"),
        fut.alias("future_close"),
    ).withColumn(
        "forward_return",
        F.when(F.col("close") != 0, F.col("future_close") / F.col("close") - 1),
    )


def lookback_windows(
    clean: DataFrame,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    features: list[str] = FEATURES,
    with_seq: bool = True,
    carry: list[str] = (),
) -> DataFrame:
    """Every `lookback`-row window per ticker with next-row action and forward return.

    Row e (1-based) ends a window when e >= lookback and row e + horizon + 1
    exists; the last window that would fit is deliberately not produced, so a
    ticker of n rows yields max(0, n - horizon - lookback) windows. The window
    body is a `collect_list` over a sliding row frame, built only when asked for.
    """
    w = ticker_order()
    cols = _window_columns(w, horizon, carry)
    if with_seq:
        frame = w.rowsBetween(-(lookback - 1), 0)
        cols.append(F.collect_list(F.array(*[F.col(f) for f in features])).over(frame).alias("seq"))
    out = _with_return(clean.select(*cols).filter(_is_end(lookback)))
    keep = ["ticker", "end_date"] + (["seq"] if with_seq else []) + [*WINDOW_ANSWERS, *carry]
    return out.select(*keep)


#: What is known about a window besides its body.
WINDOW_ANSWERS = ("y_action", "last_price", "future_price", "y_return", "target_date")


def _window_columns(w: Window, horizon: int, carry: list[str]) -> list:
    return [
        "ticker",
        F.col("date").alias("end_date"),
        F.row_number().over(w).alias("_rn"),
        F.lead("date", horizon + 1).over(w).alias("_after"),
        F.lead("label", 1).over(w).alias("y_action"),
        F.col("close").alias("last_price"),
        F.lead("close", horizon).over(w).alias("future_price"),
        F.lead("date", horizon).over(w).alias("target_date"),
        *[F.col(c) for c in carry],
    ]


def _is_end(lookback: int) -> Column:
    return (F.col("_rn") >= lookback) & F.col("_after").isNotNull()


def _with_return(rows: DataFrame) -> DataFrame:
    return rows.withColumn("y_return", F.when(F.col("last_price") != 0, F.col("future_price") / F.col("last_price") - 1))


def window_ends(clean: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON, features: list[str] = FEATURES,
                carry: list[str] = ()) -> DataFrame:
    """The windows of `lookback_windows` without a copy of each body: every clean row, in its ticker's order.

    Where `is_end` holds, a window ends: its body is the `row` (the features' values) of
    this row and of the `lookback - 1` before it in the same partition. The other
    columns are those of `lookback_windows`.
    """
    rows = clean.select("date", *_window_columns(ticker_order(), horizon, carry), F.array(*[F.col(f) for f in features]).alias("row"))
    # the window functions have already put the rows in this order, so Spark drops the sort
    rows = _with_return(rows.sortWithinPartitions("ticker", "date"))
    return rows.select("ticker", "end_date", *WINDOW_ANSWERS, *carry, _is_end(lookback).alias("is_end"), "row")


def latest_windows(
    clean: DataFrame, lookback: int = LOOKBACK, features: list[str] = FEATURES
) -> DataFrame:
    """Per ticker with at least `lookback` clean rows: the newest `lookback` rows as one window.

    Older rows are dropped before any window is built.
    """
    newest = Window.partitionBy("ticker").orderBy(F.desc("date"))
    rows = clean.withColumn("_age", F.row_number().over(newest)).filter(F.col("_age") <= lookback)
    out = rows.groupBy("ticker").agg(
        F.max("date").alias("end_date"),
        F.sort_array(F.collect_list(F.struct("date", F.array(*[F.col(f) for f in features]).alias("x")))).alias("_rows"),
        F.max_by("close", "date").alias("last_price"),
    )
    return out.filter(F.size("_rows") == lookback).select("ticker", "end_date", F.col("_rows.x").alias("seq"), "last_price")


def window_counts(clean: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """Per ticker: clean rows n and windows max(0, n - horizon - lookback)."""
    return clean.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "windows", F.greatest(F.col("rows") - F.lit(horizon + lookback), F.lit(0)).cast("bigint")
    )


def action_summary(clean: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """Per (ticker, next action): windows, mean forward return, and the ticker's newest label."""
    wins = lookback_windows(clean, lookback, horizon, with_seq=False)
    per = wins.groupBy("ticker", "y_action").agg(
        F.count(F.lit(1)).alias("windows"), F.avg("y_return").alias("avg_return")
    )
    newest = clean.groupBy("ticker").agg(F.max_by("label", "date").alias("newest_label"))
    return per.join(newest, "ticker", "left")
