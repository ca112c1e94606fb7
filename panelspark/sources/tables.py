"""Table readers.

Each table is a Parquet dataset named `<name>.parquet` under a base folder. Reads
use an explicit schema so that a drifted file fails loudly instead of silently
changing types, and so that Spark never samples files to infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.schema import FEATURES, PANEL_SCHEMA, TABLE_SCHEMAS


class MissingFeaturesError(ValueError):
    """Raised when a panel lacks one or more required feature columns."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("panel is missing feature columns: " + ", ".join(missing))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a service table with its declared schema (columns in declared order)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def check_features(columns: list[str], features: list[str] = FEATURES) -> None:
    """Fail naming every feature absent from `columns`."""
    missing = [f for f in features if f not in columns]
    if missing:
        raise MissingFeaturesError(missing)


def read_panel(spark: SparkSession, path_or_base: str, *, is_base: bool = True) -> DataFrame:
    """Read the feature panel with the explicit panel schema.

    The stored schema is checked first (a footer read, no data scan) so that a
    missing feature fails the job by name rather than turning into NULLs.
    """
    path = table_path(path_or_base, "featured_quotes") if is_base else path_or_base
    stored = spark.read.parquet(path).columns
    check_features(stored)
    return spark.read.schema(PANEL_SCHEMA).parquet(path)
