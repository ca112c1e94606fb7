"""Panel load, curation, preprocessing and profiling jobs over `featured_quotes`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import drift as D
from panelspark.operators import panel as P
from panelspark.operators import windows as W
from panelspark.plans.sqlparts import CLEAN_PANEL_CTE, CURATED_SQL, PROCESSED_CTE
from panelspark.schema import FEATURES
from panelspark.session import fingerprint, job_dir, latest_snapshot, write_and_read
from panelspark.sources.bucketed import buckets_for, read_bucketed, write_bucketed
from panelspark.sources.tables import read_panel, table_path


def load_clean_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated, complete, labelled panel: the input of sequence, split and scoring jobs.

    It is stored in buckets by ticker and made anew only when the files of the
    panel change. The jobs' per-ticker windows and joins then need no shuffle.
    """
    source = table_path(base_dir, "featured_quotes")
    files, size = fingerprint(spark, source)
    buckets = buckets_for(size)
    layout = job_dir(spark, f"panel_by_ticker/{buckets}", source, files), "ticker", "date", buckets
    stored = read_bucketed(spark, *layout)
    return write_bucketed(P.clean_panel(read_panel(spark, base_dir)), *layout) if stored is None else stored


def quotes_curate(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Nightly load: one current row per (ticker, date), written as a new snapshot of the curated panel."""
    curated = P.curate_panel(read_panel(spark, base_dir))
    out = output_dir or job_dir(spark, "curated_panel", table_path(base_dir, "featured_quotes"))
    return write_and_read(spark, curated, out).select(*curated.columns)


CURATED_PANEL_SQL = CURATED_SQL


def feature_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sketch per feature and day of the curated panel, made anew only when the panel's files change."""
    source = table_path(base_dir, "featured_quotes")
    folder = job_dir(spark, "feature_sketches", source, fingerprint(spark, source)[0])
    if stored := latest_snapshot(spark, folder):
        return spark.read.parquet(stored)
    return write_and_read(spark, D.day_sketches(P.curate_panel(read_panel(spark, base_dir))), folder)


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift monitor: how far each feature's values moved from one quarter to the next."""
    return D.quarterly_drift(feature_sketches(spark, base_dir))


def quotes_preprocess_label(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Preprocess step: drop incomplete rows, add signals and target, write the processed table."""
    processed = P.preprocess(read_panel(spark, base_dir))
    out = output_dir or job_dir(spark, "processed_panel", table_path(base_dir, "featured_quotes"))
    return write_and_read(spark, processed, out).select(*processed.columns)


PROCESSED_PANEL_SQL = f"""
WITH {PROCESSED_CTE.strip()}
SELECT * EXCLUDE (buy_signal, sell_signal), buy_signal, sell_signal,
  CASE WHEN buy_signal THEN 'buy_target' WHEN sell_signal THEN 'sell_target' ELSE 'hold' END AS target
FROM processed
"""


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts of the rule targets on the preprocessed panel."""
    return P.label_counts(P.preprocess(read_panel(spark, base_dir)))


LABEL_COUNTS_SQL = f"""
WITH {PROCESSED_CTE.strip()}
SELECT CASE WHEN buy_signal THEN 'buy_target' WHEN sell_signal THEN 'sell_target' ELSE 'hold' END AS target,
       count(*) AS count
FROM processed GROUP BY 1
"""


def label_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights n / (3 n_c) from the preprocessed labels."""
    return P.class_weights(P.preprocess(read_panel(spark, base_dir)))


CLASS_WEIGHTS_SQL = f"""
WITH {PROCESSED_CTE.strip()},
c AS (
  SELECT CASE WHEN buy_signal THEN 'buy' WHEN sell_signal THEN 'sell' ELSE 'hold' END AS label, count(*) AS count
  FROM processed GROUP BY 1
)
SELECT label, count, (SELECT sum(count) FROM c) / (3.0 * count) AS weight FROM c
"""


def panel_range_scan(
    spark: SparkSession, base_dir: str, start=None, end=None, ticker: str | None = None
) -> DataFrame:
    """Panel rows of a date range (or of the start day), optionally of one ticker."""
    return P.range_scan(read_panel(spark, base_dir), start, end, ticker)


PANEL_LATEST_DAY_SQL = """
SELECT * FROM featured_quotes WHERE date = (SELECT max(date) FROM featured_quotes)
"""


def panel_last_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date and row count per ticker."""
    return P.last_dates(read_panel(spark, base_dir))


LAST_DATES_SQL = """
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count
FROM featured_quotes GROUP BY ticker
"""


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column count and column names of the panel as stored."""
    return P.table_profile(spark.read.parquet(table_path(base_dir, "featured_quotes")))


def quotes_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-feature NULL / NaN / inf / beyond-float32 counts and finite-value statistics."""
    return P.quality_profile(read_panel(spark, base_dir))


QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{f}' AS feature,
  count(*) FILTER (WHERE {f} IS NULL) AS null_count,
  count(*) FILTER (WHERE isnan({f})) AS nan_count,
  count(*) FILTER (WHERE isinf({f})) AS inf_count,
  count(*) FILTER (WHERE isfinite({f}) AND abs({f}) > 3.4028234663852886e38) AS beyond_float32_count,
  count(*) FILTER (WHERE isfinite({f}) AND abs({f}) <= 3.4028234663852886e38) AS finite_count,
  min({f}) FILTER (WHERE isfinite({f})) AS min,
  max({f}) FILTER (WHERE isfinite({f})) AS max,
  avg({f}) FILTER (WHERE isfinite({f})) AS mean,
  stddev_samp({f} / s) FILTER (WHERE isfinite({f})) * any_value(s) AS stddev
FROM featured_quotes,
  (SELECT coalesce(max(abs({f})) FILTER (WHERE isfinite({f})), 1.0) AS s FROM featured_quotes)"""
    for f in FEATURES
)


def quotes_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and exact count of the finite values of every feature."""
    return P.feature_quantiles(read_panel(spark, base_dir))


def scoring_value_clip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every panel row made safe to score: missing / infinite -> 0, clipped to float32."""
    return P.clip_for_scoring_rows(read_panel(spark, base_dir))


SCORING_CLIP_SQL = "SELECT ticker, date, " + ", ".join(
    f"CASE WHEN isfinite({f}) THEN least(greatest({f}, -3.4028234663852886e38), 3.4028234663852886e38) "
    f"ELSE 0.0 END AS {f}"
    for f in FEATURES
) + ", loaded_at FROM featured_quotes"


def ticker_label_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, how often the rules label a clean row buy, sell or hold."""
    return P.label_rates(load_clean_panel(spark, base_dir))


LABEL_RATES_SQL = f"""
WITH {CLEAN_PANEL_CTE.strip()}
SELECT ticker, count(*) AS rows,
  count(*) FILTER (WHERE label = 'buy') AS buy,
  count(*) FILTER (WHERE label = 'sell') AS sell,
  count(*) FILTER (WHERE label = 'hold') AS hold,
  count(*) FILTER (WHERE label = 'buy') / count(*) AS buy_rate,
  count(*) FILTER (WHERE label = 'sell') / count(*) AS sell_rate
FROM clean GROUP BY ticker
"""


def latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest finite close and its date per ticker."""
    return P.latest_price(P.curate_panel(read_panel(spark, base_dir)))


LATEST_PRICE_SQL = f"""
WITH curated AS ({CURATED_SQL})
SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_price
FROM curated WHERE isfinite(close) GROUP BY ticker
"""


def ticker_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker: clean history length and the number of 32-row windows it yields."""
    return W.window_counts(load_clean_panel(spark, base_dir))


WINDOW_COUNTS_SQL = f"""
WITH {CLEAN_PANEL_CTE.strip()}
SELECT ticker, count(*) AS rows, greatest(count(*) - 33, 0) AS windows FROM clean GROUP BY ticker
"""
