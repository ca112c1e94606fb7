"""How far the panel's features move over time, told from small sketches of each day.

A sketch stands for the day's distribution of a feature, and sketches of days
merge into one of any period. Two periods are compared by the greatest distance
of their distribution functions (the two-sample Kolmogorov-Smirnov statistic), so
no comparison reads the panel again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import is_finite
from panelspark.operators.panel import long_features
from panelspark.schema import FEATURES

#: Size parameter of the sketches. A share read from one is off by about 0.0015.
SKETCH_SIZE = 2000
#: Values that stand for a period when two are compared; adds up to 1 / 1000 to the error.
POINTS = 1000


def day_sketches(panel: DataFrame, features: list[str] = FEATURES, size: int = SKETCH_SIZE) -> DataFrame:
    """(feature, date, n, sketch) of the usable values, those neither NULL, NaN nor infinite.

    A day without usable values has n = 0 and no sketch.
    """
    usable = F.when(is_finite("x"), F.col("x"))
    return long_features(panel, features, ["date"]).groupBy("feature", "date").agg(
        F.count(usable).alias("n"), F.kll_sketch_agg_double(usable, F.lit(size)).alias("sketch")).withColumn(
        "sketch", F.when(F.col("n") > 0, F.col("sketch")))


def by_quarter(days: DataFrame) -> DataFrame:
    """(feature, quarter, n, sketch): the days of each calendar quarter, named by its first day, merged."""
    quarter = F.trunc("date", "quarter").alias("quarter")
    return days.groupBy("feature", quarter).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))


def quarterly_drift(days: DataFrame, points: int = POINTS) -> DataFrame:
    """Per feature and quarter, the distance to the quarter just before; NULL if either has no usable value.

    Each quarter is read off as `points` values that stand for equal shares of
    it. Passing over the values of both in order, the distance is the most by
    which one quarter's share is ever ahead.
    """
    shares = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    values = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", shares))
    now = by_quarter(days).select("feature", "quarter", "n", values.alias("values"))
    before = now.select("feature", F.add_months("quarter", 3).alias("quarter"), F.col("n").alias("n_before"), F.col("values").alias("before"))
    pairs = now.join(before, ["feature", "quarter"])
    passed = F.concat(F.transform("values", lambda x: F.struct(x.alias("x"), F.lit(1).alias("ahead"))),
                      F.transform("before", lambda x: F.struct(x.alias("x"), F.lit(-1).alias("ahead"))))
    so_far = F.sum(F.sum("ahead")).over(Window.partitionBy("feature", "quarter").orderBy("x"))
    distances = (pairs.select("feature", "quarter", F.inline(passed)).groupBy("feature", "quarter", "x").agg(F.abs(so_far).alias("gap"))
                 .groupBy("feature", "quarter").agg((F.max("gap") / points).alias("distance")))
    return pairs.join(distances, ["feature", "quarter"], "left").select("feature", "quarter", "n_before", "n", "distance")
