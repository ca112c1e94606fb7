"""panelspark: Spark-native jobs for a daily ticker x date feature panel.

The library reads a wide feature panel and the service logs around it (asset
payloads, prediction, activity, training and evaluation logs), cleans and labels
the panel, builds lookback windows, splits and balances training data, trains and
applies Spark ML models, and computes metrics and log summaries, all as DataFrame
plans that Catalyst optimises and that scale with the cluster.
"""

from panelspark.schema import FEATURES

__all__ = ["FEATURES"]
