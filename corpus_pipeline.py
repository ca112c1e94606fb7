"""From raw documents to a sharded training corpus.

Quality rules drop poor documents, one of each group of near copies stays,
documents with benchmark passages go, sources are mixed to target weights, and
the result is placed on shards. Each stage's result is written and read again
before the next one starts, so a lost executor costs one stage at most.

    spark-submit corpus_pipeline.py /data/corpus
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import decontaminate, mixture, quality_rules, sharding, simhash_dedup
from panelspark.llm.texts import read, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, read(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash_dedup.keep_one(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.keep_clean(docs, read(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixture.mix(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharding.place(docs, "doc_id", sharding.even_tree())


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("source_mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).groupBy("shard").count().show(100)
