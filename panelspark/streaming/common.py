"""Stream sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelspark.schema import TABLE_SCHEMAS
from panelspark.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table `name`.

    `source` is either a folder of `<name>.parquet` tables (a table stored as a
    single file is streamed from its folder with a file-name filter) or the
    table's own folder of Parquet files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source, name)
    if exists(spark, path):
        if is_dir(spark, path):
            return reader.parquet(path)
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(source)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def file_sink(df: DataFrame, out: str, checkpoint: str, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append to a Parquet folder with the exactly-once file sink (its metadata log)."""
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.outputMode("append").trigger(availableNow=True).start()


def idempotent_batch_writer(spark: SparkSession, folder: str):
    """A `foreachBatch` helper: write each micro-batch once to `folder/batch=<id>`.

    A batch replayed after a restart finds its folder already committed
    (`_SUCCESS`) and is skipped. Writes only ever append (nothing is deleted);
    if a crash left files of an uncommitted attempt, the replay adds the same
    rows again and readers collapse such exact copies.
    """

    def path_for(batch_id: int) -> str:
        return f"{folder}/batch={batch_id:012d}"

    def committed(batch_id: int) -> bool:
        return exists(spark, f"{path_for(batch_id)}/_SUCCESS")

    return path_for, committed
