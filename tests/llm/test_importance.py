import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import importance as I

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None, grams: int) -> list[str]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i: i + n]) for n in range(1, grams + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs: list[tuple], target: list, share: float, least: int, grams: int, buckets: int) -> dict:
    """The whole rule in plain Python."""
    bucket = lambda f: crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in plain_features(t, grams))
    t = Counter(bucket(f) for x in target for f in plain_features(x, grams))
    out = {}
    for i, text in docs:
        found = plain_features(text, grams)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"{I.SEED}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    enough = [i for i, text in docs if len(plain_features(text, 1)) >= least]
    order = sorted(enough, key=lambda i: (-out[i][2], i is None, i))
    for rank, i in enumerate(order[: int(share * len(enough) + 1e-9)], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("grams", [1, 2])
def test_matches_the_plain_rule(spark, grams):
    rng = np.random.default_rng(3)
    words = ["Stock", "price", "é", "x1", "moon", "a-b", "Ünder", "the", "of", "\x00tail"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 40)))) for i in range(400)] + [(None, "the of " * 9), (900, None), (901, ""), (902, "moon " * 30_000)]
    target = ["stock price of the moon"] * 5 + [None, "é é"]
    got = I.resample(spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5),
                     spark.createDataFrame([(t,) for t in target], "text string"), share=0.3, least_words=8, grams=grams, buckets=50)
    told = plain_resample(docs, target, 0.3, 8, grams, 50)
    rows = got.collect()
    assert len(rows) == len(docs)
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows} == told


def test_nth_largest(spark):
    rng = np.random.default_rng(8)
    for values in (rng.integers(-10**12, 10**12, 3000), np.repeat([5, 5, 7, -9], 700), rng.integers(0, 3, 2000), np.full(900, 4)):
        df = spark.createDataFrame([(int(v),) for v in values], "anything long").cache()
        told = sorted(values.tolist(), reverse=True)
        for n in (1, 2, 700, len(told) // 2, len(told)):
            # a crude sketch, so that brackets fail and are widened
            assert I.nth_largest(df, n, error=0.05, most_sorted=20) == told[n - 1]
    with pytest.raises(ValueError):
        I.nth_largest(df, 901)


def test_ties_repeats_and_small_tables(spark):
    rows = [(3, 10, True), (2, 10, True), (None, 10, True), (1, 10, False), (5, 11, True), (5, 11, True), (9, 1, True)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, eligible boolean")
    ranks = lambda n: sorted((r["rank"], r["doc_id"]) for r in I.ranked(scored, n).collect() if r["rank"])
    assert ranks(1) == [(1, 5)] and ranks(3) == [(1, 5), (2, 5), (3, 2)]
    assert ranks(5) == [(1, 5), (2, 5), (3, 2), (4, 3), (5, None)] and len(ranks(99)) == 6 and ranks(0) == []
    assert I.ranked(scored, 2).count() == len(rows) and I.ranked(scored.limit(0), 2).count() == 0
    none = spark.createDataFrame([], "doc_id long, text string")
    assert I.resample(none, none).count() == 0


def test_benchmark_draw(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("text").collect()]
    got = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in I.draw_like_benchmark(spark, sf0001).collect()}
    assert got == plain_resample(docs, target, I.SHARE, I.LEAST_WORDS, I.GRAMS, I.BUCKETS)
