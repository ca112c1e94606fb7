"""Panel curation, cleaning, labelling, scans and profiles.

All operators are plain DataFrame plans. Deduplication is an aggregate on
(ticker, date). Jobs that need whole histories shuffle by ticker first, and the
aggregate then works within these partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions import all_finite, buy_signal, clip_for_scoring, is_finite, parse_number
from panelspark.functions import rule_label, sell_signal, target_label
from panelspark.schema import FEATURES, FLOAT32_MAX, PANEL_COLUMNS
from panelspark.sources.tables import check_features


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the one with the greatest `order` columns.

    Implemented as `max(struct(order..., other columns...))`: a declarative
    aggregate with partial aggregation, so duplicates are folded map-side.
    Ties on `order` fall to the greatest remaining columns, which makes the
    choice deterministic whatever the partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    return df.groupBy(*keys).agg(F.max(packed).alias("_row")).select(
        *[F.col(k) for k in keys], *[F.col("_row." + c).alias(c) for c in order + rest]
    ).select(*df.columns)


def curate_panel(panel: DataFrame) -> DataFrame:
    """One current row per (ticker, date): the row with the greatest loaded_at.

    NULL tickers are dropped; ticker text is compared as stored; feature values
    pass unchanged (NULL, NaN and infinities included).
    """
    check_features(panel.columns)
    cols = [c for c in PANEL_COLUMNS if c in panel.columns]
    return latest_per_key(
        panel.select(*cols).filter(F.col("ticker").isNotNull()), ["ticker", "date"], ["loaded_at"]
    )


def drop_incomplete_rows(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Keep rows whose every feature is non-NULL, non-NaN and finite; other columns untouched."""
    check_features(df.columns, features)
    return df.filter(all_finite(features))


def add_signals(df: DataFrame) -> DataFrame:
    """Add buy_signal, sell_signal (never NULL) and target in buy_target / sell_target / hold."""
    return (
        df.withColumn("buy_signal", buy_signal())
        .withColumn("sell_signal", sell_signal())
        .withColumn("target", target_label(F.col("buy_signal"), F.col("sell_signal")))
    )


def preprocess(panel: DataFrame) -> DataFrame:
    """Check features, drop incomplete rows, add signals and target (repeats kept)."""
    return add_signals(drop_incomplete_rows(panel))


def clean_panel(panel: DataFrame, by_ticker: bool = True) -> DataFrame:
    """Curated panel restricted to complete rows, with the rule label buy / sell / hold.

    This is the input of every sequence, split and scoring job. With
    `by_ticker`, rows are shuffled once by ticker before deduplication: that
    partitioning satisfies both the (ticker, date) deduplication and every
    per-ticker window downstream, so the panel crosses the network once. A
    ticker holds at most one row per trading day (plus rare restatements), so
    no ticker partition can grow beyond the calendar.
    """
    if by_ticker:
        panel = panel.filter(F.col("ticker").isNotNull()).repartition("ticker")
    return drop_incomplete_rows(curate_panel(panel)).withColumn("label", rule_label())


def label_counts(processed: DataFrame, col: str = "target") -> DataFrame:
    """Rows per label value that occurs."""
    return processed.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def class_weights(processed: DataFrame, k: int = 3) -> DataFrame:
    """Balanced class weights n / (k * n_c) over labels with '_target' removed.

    The class count table has at most three rows, so the total is taken with
    an unpartitioned window over that tiny aggregate.
    """
    from pyspark.sql import Window

    counts = processed.groupBy(F.replace(F.col("target"), F.lit("_target"), F.lit("")).alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("label", "count", (total / (F.lit(k) * F.col("count"))).alias("weight"))


def resolve_start(panel: DataFrame, start: dt.date | str | None, ticker: str | None) -> dt.date:
    """Default start date: newest date (of the ticker, if given), else today in UTC."""
    if start is not None:
        return dt.date.fromisoformat(str(start))
    scope = panel if ticker is None else panel.filter(F.col("ticker") == ticker)
    newest = scope.agg(F.max("date")).first()[0]
    return newest if newest is not None else dt.datetime.now(dt.timezone.utc).date()


def range_scan(
    panel: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    ticker: str | None = None,
) -> DataFrame:
    """Rows in [start, end] (or on `start` when no end), optionally of one ticker.

    The default start is resolved to a literal first (a one-value aggregate),
    so the final filter is a plain literal comparison that Parquet pushes down
    to row-group statistics.
    """
    s = resolve_start(panel, start, ticker)
    cond = F.col("date").between(F.lit(s), F.lit(dt.date.fromisoformat(str(end)))) if end is not None else (
        F.col("date") == F.lit(s)
    )
    if ticker is not None:
        cond = cond & (F.col("ticker") == F.lit(ticker))
    return panel.filter(cond)


def last_dates(panel: DataFrame) -> DataFrame:
    """Per ticker (NULL its own group): first and last date and row count."""
    return panel.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("row_count"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row: row count, column count and column names in table order (lazy)."""
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("columns"),
    )


def long_features(df: DataFrame, features: list[str], keep: list[str] = ()) -> DataFrame:
    """Unpivot the features into (feature, x) rows.

    Grouping the long form by feature keeps each generated aggregate small;
    thirteen features x nine statistics in one wide aggregate compile to code
    too large to run fast. Each map task folds its rows into 13 partial rows,
    so the shuffle carries no more than the wide form would.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    return df.select(*keep, F.inline(pairs))


# Squares of values beyond this magnitude may overflow a double. For features
# holding such values, moments are taken on x * 2**-600 instead (computed in the
# same pass): the largest double then squares to about 1e255, and the values
# whose squares underflow are negligible beside the huge ones.
_SAFE_MAGNITUDE = 1e150
_TINY = 2.0 ** -600


def quality_profile(panel: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: NULL / NaN / inf / beyond-float32 / finite counts and stats of finite values.

    One grouped pass over the unpivoted features. Mean and sample standard
    deviation are also computed on values scaled by 2**-600 and these are
    used for features holding values beyond 1e150, whose sums or squares could
    overflow. An empty panel gives counts of 0.
    """
    check_features(panel.columns, features)
    x = F.col("x")
    fin = F.when(is_finite(x), x)
    maxabs = F.max(F.abs(fin))
    plain = F.stddev_samp(fin)
    scaled = F.stddev_samp(fin * F.lit(_TINY)) / F.lit(_TINY)
    g = long_features(panel, features).groupBy("feature").agg(
        F.count_if(x.isNull()).alias("null_count"),
        F.count_if(F.isnan(x)).alias("nan_count"),
        F.count_if(x.isin(float("inf"), float("-inf"))).alias("inf_count"),
        F.count_if(is_finite(x) & (F.abs(x) > F.lit(FLOAT32_MAX))).alias("beyond_float32_count"),
        F.count_if(is_finite(x) & (F.abs(x) <= F.lit(FLOAT32_MAX))).alias("finite_count"),
        F.min(fin).alias("min"),
        F.max(fin).alias("max"),
        # scaled down before they are added up: the sum of huge values would overflow
        F.when(maxabs > F.lit(_SAFE_MAGNITUDE), F.avg(fin * F.lit(_TINY)) / F.lit(_TINY)).otherwise(F.avg(fin)).alias("mean"),
        F.when(maxabs > F.lit(_SAFE_MAGNITUDE), scaled).otherwise(plain).alias("stddev"),
    )
    names = panel.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")
    found = F.broadcast(names).join(g, "feature", "left").orderBy("_pos").drop("_pos")
    return found.fillna(0, subset=[c for c in found.columns if c.endswith("_count")])


def feature_quantiles(
    panel: DataFrame, features: list[str] = FEATURES, accuracy: int = 20000
) -> DataFrame:
    """Approximate p25 / p50 / p75 and exact count of the finite values of each feature.

    `percentile_approx` keeps a mergeable quantile summary per partition and
    feature; with accuracy A the rank error is at most n / A (here 0.005% of n).
    """
    long = long_features(panel, features).filter(is_finite("x"))
    g = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    names = panel.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")
    out = F.broadcast(names).join(g, "feature", "left")
    return out.select(
        "feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def clip_for_scoring_rows(panel: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Keep every row; missing / infinite features -> 0.0, others clipped to float32."""
    return panel.select(
        *[clip_for_scoring(c).alias(c) if c in features else F.col(c) for c in panel.columns]
    )


def label_rates(clean: DataFrame) -> DataFrame:
    """Per ticker: rows, buy / sell / hold counts and buy and sell rates."""
    agg = clean.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == "buy").alias("buy"),
        F.count_if(F.col("label") == "sell").alias("sell"),
        F.count_if(F.col("label") == "hold").alias("hold"),
    )
    return agg.select(
        "*",
        (F.col("buy") / F.col("rows")).alias("buy_rate"),
        (F.col("sell") / F.col("rows")).alias("sell_rate"),
    )


def latest_price(curated: DataFrame) -> DataFrame:
    """Per ticker, the newest date with a finite close and that close.

    `max_by` is a partial aggregate, so only one candidate per ticker and map
    task crosses the shuffle.
    """
    usable = curated.filter(is_finite("close"))
    return usable.groupBy("ticker").agg(
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_price")
    )


__all__ = [
    "add_signals",
    "class_weights",
    "clean_panel",
    "clip_for_scoring_rows",
    "curate_panel",
    "drop_incomplete_rows",
    "feature_quantiles",
    "label_counts",
    "label_rates",
    "last_dates",
    "latest_per_key",
    "latest_price",
    "preprocess",
    "quality_profile",
    "range_scan",
    "table_profile",
]


def coerce_numeric(df: DataFrame, features: list[str], label_col: str) -> DataFrame:
    """Turn feature columns into doubles (text that is no number becomes missing), then drop rows
    with a missing feature or label. Infinite values are kept; NaN counts as missing."""
    def number(c: str) -> Column:
        if not isinstance(df.schema[c].dataType, T.StringType):
            return F.col(c).cast("double")
        infinite = F.col(c).rlike(r"(?i)^\s*[+-]?inf(inity)?\s*$")
        return F.when(infinite, F.col(c).try_cast("double")).otherwise(parse_number(F.col(c)))

    out = df.select(*[number(c).alias(c) if c in features else F.col(c) for c in df.columns])
    keep = F.col(label_col).isNotNull()
    for c in features:
        keep = keep & F.col(c).isNotNull() & ~F.isnan(c)
    return out.filter(keep)


def feature_skew(panel: DataFrame, served: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature, over the (ticker, date) pairs in both tables: usable values on either side and their differences.

    A value is usable if it is neither NULL, NaN nor infinite.
    """
    values = lambda side: F.array(*[F.when(is_finite(f), F.col(f)) for f in features]).alias(side)
    both = panel.select("ticker", "date", values("a")).join(served.select("ticker", "date", values("b")), ["ticker", "date"])
    named = F.arrays_zip(F.array(*[F.lit(f) for f in features]).alias("feature"), "a", "b")
    a, b = F.col("a"), F.col("b")
    gap = F.abs(a - b)
    found = both.select(F.inline(named)).groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(gap).alias("compared"),
        F.count_if(a.isNotNull() & b.isNull()).alias("only_panel"),
        F.count_if(a.isNull() & b.isNotNull()).alias("only_service"),
        F.count_if(a != b).alias("differing"),
        F.avg(gap).alias("mean_abs_diff"),
        F.max(gap).alias("max_abs_diff"),
    )
    # features are reported also when the tables share no pair
    return panel.sparkSession.createDataFrame([(f,) for f in features], "feature string").join(found, "feature", "left").fillna(
        0, subset=["pairs", "compared", "only_panel", "only_service", "differing"])
