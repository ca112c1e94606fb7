"""Documents drawn so that their words are distributed like those of a target text.

Words, and runs of them, are hashed into buckets, and both the corpus and the
target are counted by bucket. A document weighs as much as its features are
likelier in the target; noise from its id turns the largest scores into a random
draw without replacement (the Gumbel trick), which repeats exactly.

The cutoff is found without sorting the corpus: a quantile sketch gives two scores
that should enclose it, exact counts outside them prove it or widen them, and only
what lies between is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.texts import map_texts, read, stored
from panelspark.llm.training_order import numbered
from panelspark.session import job_dir, write_snapshot

BUCKETS = 10_000
#: Features are runs of up to so many words.
GRAMS = 1
LEAST_WORDS = 20
SHARE = 0.1
SEED = 2024
#: Rank error of the sketch, as a share of the rows.
SKETCH_ERROR = 1e-4
#: A bracket of so many rows or fewer is sorted; a larger one is bracketed again.
MOST_SORTED = 100_000
#: Words are digits, a to z and everything beyond ASCII; A to Z count as lower case.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def features(text: str | None, grams: int = GRAMS, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a whole text, and the bucket of each of its features, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    found = words[:]
    for n in range(2, grams + 1):
        found += map(b" ".join, zip(*[words[i:] for i in range(n)]))
    return len(words), np.fromiter(map(crc32, found), np.int64, len(found)) % buckets


def bucket_counts(texts: DataFrame, grams: int = GRAMS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. A task sends one number a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(features(text.as_py(), grams, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a feature of each bucket speaks for the target; counts are smoothed by one."""
    size, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, made from the id alone. A null id counts as an empty one."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(drawn)))


def nth_largest(values: DataFrame, n: int, error: float = SKETCH_ERROR, most_sorted: int = MOST_SORTED) -> int:
    """The `n`-th largest (from 1) of the integers in the only column of `values`, which has no nulls.

    Each bracket is proven by exact counts before it is used, so the sketch's
    error costs time, never the result. A bracket that is still large is
    bracketed again, unless all its values are equal.
    """
    inside, v = values.toDF("v"), F.col("v")
    size, margin = inside.count(), 2 * error
    if not 1 <= n <= size:
        raise ValueError(f"no value number {n} among {size}")
    while size > most_sorted:
        at = 1 - (n - 0.5) / size
        low, high = inside.agg(F.percentile_approx(v, [max(0.0, at - margin), min(1.0, at + margin)], round(1 / error))).first()[0]
        above, between = inside.agg(F.count_if(v > high), F.count_if(v.between(low, high))).first()
        if not above < n <= above + between:
            margin *= 4
            continue
        if low == high:
            return low
        if between == size:  # a few values make up all rows: halve their range
            high = (low + high) // 2
            above = inside.where(v > high).count()
            low, high, n, size = (high + 1, None, n, above) if n <= above else (None, high, n - above, size - above)
            inside = inside.where(v >= low if high is None else v <= high)
            continue
        inside, n, size = inside.where(v.between(low, high)), n - above, between
    return inside.orderBy(v.desc()).offset(n - 1).first()[0]


def ranked(scored: DataFrame, n: int) -> DataFrame:
    """`scored` (doc_id, score, eligible, ...) with `rank`: 1 to `n` for the largest scores of eligible rows, else null.

    Ties go to the smaller doc_id, one without id last. Of repeated rows, as many
    are drawn as there is room for. With fewer than `n` eligible rows all are
    drawn. `scored` is read several times, so give it stored.
    """
    spark, columns = scored.sparkSession, scored.columns
    eligible = scored.where("eligible")
    n = min(n, eligible.count())
    undrawn = scored.withColumn("rank", F.lit(None).cast("long"))
    if n < 1:
        return undrawn
    cut = nth_largest(eligible.select("score"), n)
    # ~id turns the order of ids round
    turned = F.coalesce(F.bitwise_not(F.col("doc_id").cast("long")), F.lit(-(1 << 63)))
    tied = eligible.where(F.col("score") == cut).select(turned.alias("turned"))
    last = nth_largest(tied, n - eligible.where(F.col("score") > cut).count())
    drawn = F.col("eligible") & ((F.col("score") > cut) | ((F.col("score") == cut) & (turned >= last)))
    path = write_snapshot(scored.where(drawn).orderBy(F.desc("score"), F.desc(turned)), job_dir(spark, "llm/importance_drawn"))
    numbers = numbered(spark, path)[0].select(*columns, F.when(F.col("number") < n, F.col("number") + 1).alias("rank"))
    return numbers.unionByName(undrawn.where(~drawn))


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, least_words: int = LEAST_WORDS,
             grams: int = GRAMS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, eligible, rank) for every row of `docs` (doc_id, text).

    Of the documents with at least `least_words` words, `share` are drawn to
    resemble the texts of `target` (text); `rank` is null for the others. Null
    and empty texts have no features and weigh 0; repeated rows stay repeated;
    an empty `docs` gives no rows, and an empty `target` a draw by rarity of the buckets.
    """
    gain = gains(bucket_counts(docs, grams, buckets), bucket_counts(target, grams, buckets))

    def measure(texts: list[str | None]) -> list[list[int]]:
        found = [features(t, grams, buckets) for t in texts]
        return [[n for n, _ in found], [len(f) for _, f in found], [int(gain[f].sum()) for _, f in found]]

    weighed = map_texts(docs, "text", ["doc_id"], "n_words long, n_features long, weight long", measure)
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
                    .withColumn("eligible", F.col("n_words") >= least_words), "importance_scores")
    return ranked(scored, math.floor(round(share * scored.where("eligible").count(), 6)))


def draw_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: a tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
