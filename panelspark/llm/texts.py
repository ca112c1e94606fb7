"""Reading documents, and measuring whole texts in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelspark.session import job_dir, write_snapshot
from panelspark.sources.tables import table_path

#: What separates words: ASCII white space only, as `bytes.split()` has it.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and a costly
    pass over the texts runs once.
    """
    spark = df.sparkSession
    path = write_snapshot(df, job_dir(spark, f"llm/{job}", uuid.uuid4().hex))
    return spark.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, most: int, *by: str) -> DataFrame:
    """`most` rows, or all if fewer, picked by a hash of the columns `by`.

    A first cut leaves about twice as many, so that tasks don't each send the
    driver `most` rows.
    """
    share = min(1.0, 2 * most / max(1, df.count()))
    turn = F.xxhash64(*by)
    return df.where(turn / F.lit(2.0**64) + 0.5 <= share).orderBy(turn, *by).limit(most)


def map_texts(df: DataFrame, text: str, keep: list[str], made: str,
              measure: Callable[[list[str | None]], list[list]]) -> DataFrame:
    """The columns `keep` and those that `measure` makes of whole texts.

    `made` declares the new columns (DDL); `measure` gets the texts of a batch
    and returns one list of values per new column. New columns replace kept
    ones of the same name.
    """
    fields = StructType.fromDDL(made)
    keep = [c for c in keep if c not in fields.names]
    types = [to_arrow_type(f.dataType) for f in fields]
    schema = StructType([df.schema[c] for c in keep] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = measure(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                batch.columns[: len(keep)] + [pa.array(v, t) for v, t in zip(values, types)], names=schema.names)

    # positions, not names: the text may also be one of the kept columns
    return df.select(*[df[c] for c in keep], df[text].alias("whole text")).mapInArrow(run, schema)
