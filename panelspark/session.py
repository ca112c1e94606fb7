"""Session settings and the shared storage folder jobs write to.

Jobs write their tables under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), read from the running session. Written tables are
immutable snapshots: a rerun writes a new snapshot folder and readers take the
newest complete one, so a rerun replaces a result without deleting anything and
a reader never sees a half-written table.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (UTC, AQE, skew join)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When the session names none, a folder under the session's warehouse
    directory (shared storage on a cluster) is registered as the checkpoint
    folder and used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    per_context = spark.sparkContext.getCheckpointDir()
    if per_context:
        # Spark checkpoints into <dir>/<random id> per context; the stable root is <dir>
        return per_context.rstrip("/").rsplit("/", 1)[0]
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = f"{warehouse.rstrip('/')}/_panelspark_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def input_tag(*parts: str) -> str:
    """A short stable tag of the inputs, so results of different inputs never mix."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


# Version of the on-disk layout of job folders. Streaming checkpoints only
# resume a plan of the same shape, and saved tables and models follow the code
# that wrote them, so a change of either bumps this and starts fresh folders.
LAYOUT_VERSION = "v6"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder of one job over one input (for checkpoints and streaming sinks)."""
    return f"{checkpoint_dir(spark)}/panelspark/{LAYOUT_VERSION}/{job}/{input_tag(*inputs)}"


def fingerprint(spark: SparkSession, path: str) -> tuple[str, int]:
    """A tag of the files in `path` that changes when any does, and their size in bytes."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return input_tag(*map(str, sorted(found))), sum(size for _, size, _ in found)


def new_snapshot(table_dir: str) -> str:
    """Path of a snapshot folder that is yet to be written."""
    return f"{table_dir}/snapshot={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, file_rows: int = 0) -> str:
    """Write `df` as a new snapshot folder of `table_dir`, with at most `file_rows` rows in a file (0: as the session says), and return its path."""
    path = new_snapshot(table_dir)
    w = df.write.mode("errorifexists")
    if file_rows:
        w = w.option("maxRecordsPerFile", file_rows)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete snapshot of `table_dir`, or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith("snapshot=")
    )
    for name in reversed(names):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}/_SUCCESS")):
            return f"{table_dir}/{name}"
    return None


def write_by_part(df: DataFrame, key: str, table_dir: str, parts: int) -> DataFrame:
    """Write a snapshot in `parts` folders by the hash of `key`, and read it back with the extra column `part`.

    A filter or join that knows `part` reads only the folders that it needs,
    whatever values `key` has. Full folders get several files, sparse ones one.
    """
    rows = df.withColumn("part", part_of(F.col(key), parts)).hint("rebalance", "part")
    path = write_snapshot(rows, table_dir, ["part"])
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def part_of(key: Column, parts: int) -> Column:
    return F.coalesce(F.pmod(F.xxhash64(key), F.lit(parts)), F.lit(0)).cast("int")


def write_and_read(spark: SparkSession, df: DataFrame, table_dir: str, partition_by=None, file_rows: int = 0) -> DataFrame:
    """Write a snapshot and return a DataFrame reading it back (this also cuts lineage)."""
    path = write_snapshot(df, table_dir, partition_by, file_rows)
    return spark.read.parquet(path)
