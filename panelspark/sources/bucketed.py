"""Tables stored in buckets by a key, so that joins, groupings and windows over it need no shuffle.

Spark only knows a table's buckets from its catalog. A table is therefore registered
there under a name made from its folder, in every session that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import input_tag, latest_snapshot, new_snapshot

#: Bytes of input that a bucket is meant for.
BUCKET_BYTES = 128 << 20
LEAST_BUCKETS = 8


def buckets_for(size: int) -> int:
    """A power of two, so that tables of different sizes can still be joined bucket by bucket."""
    return max(LEAST_BUCKETS, 1 << (-(-size // BUCKET_BYTES) - 1).bit_length())


def _name(path: str) -> str:
    return f"bucketed_{input_tag(path)}"


def write_bucketed(df: DataFrame, table_dir: str, key: str, order: str, buckets: int) -> DataFrame:
    """Write a snapshot in `buckets` files by `key`, each sorted by `order`, and read it back."""
    path = new_snapshot(table_dir)
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key, order)
     .option("path", path).saveAsTable(_name(path)))
    return df.sparkSession.table(_name(path))


def read_bucketed(spark: SparkSession, table_dir: str, key: str, order: str, buckets: int) -> DataFrame | None:
    """The newest snapshot that `write_bucketed` wrote with these settings, or None."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        return None
    if not spark.catalog.tableExists(_name(path)):
        columns = spark.read.parquet(path).schema.toDDL()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_name(path)} ({columns}) USING parquet "
                  f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`, `{order}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(_name(path))
