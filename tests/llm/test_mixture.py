import numpy as np

from panelspark.llm import mixture as M


def test_targets_share_everything_and_respect_the_limit():
    assert M.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    want = M.targets([10, 500, 490], [5, 2, 1])
    assert want[0] == 30 and abs(sum(want) - 1000) < 1e-9 and abs(want[1] - 2 * want[2]) < 1e-9
    assert M.targets([0, 0], [5, 2]) == [0, 0] and M.targets([], []) == []


def test_splitting_tree_keeps_quotas_and_evens_shards():
    quotas = np.array([1000, 37, 0, 1])
    dealt = M.split_quotas(quotas, 13, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 1 and (dealt >= 0).all()


def rows_of(spark):
    rows = [(i, "w " * (1 + i * 37 % 60), f"s{i % 4}" if i % 9 else None, "kept") for i in range(2500)]
    rows += [(9000, None, "s1", "x"), (9001, "", "s2", None), (None, "a b c", "s3", "x"), (5, "w " * 6, "s1", "x"), (5, "w " * 6, "s1", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")


def test_mix_meets_targets_and_agrees_between_runs(spark):
    docs = rows_of(spark)
    mixed = M.mix(docs, shards=8)
    assert mixed.dtypes == docs.dtypes
    got = mixed.collect()
    words = lambda rows: {s: sum(len((r["text"] or "").split()) for r in rows if r["source"] == s) for s in ("s0", "s1", "s2", "s3", None)}
    want = M.targets(list(words(docs.collect()).values()), [5, 2, 1, 5, 2])
    assert all(abs(a - b) <= 31 for a, b in zip(words(got).values(), want))
    times = {}
    for r in got:
        times[r["doc_id"]] = times.get(r["doc_id"], 0) + 1
    assert max(n for i, n in times.items() if i != 5) <= 3
    assert sorted(map(str, got)) == sorted(map(str, M.mix(docs.repartition(5), shards=8).collect()))
    sizes = [sum(len((r["text"] or "").split()) for r in part) for part in mixed.rdd.glom().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)


def test_large_shards_are_several_files(spark, monkeypatch):
    docs = rows_of(spark)
    whole = sorted(map(str, M.mix(docs, shards=4).collect()))
    monkeypatch.setattr(M, "FILE_WORDS", 5000)
    mixed = M.mix(docs, shards=4)
    assert mixed.rdd.getNumPartitions() == 16 and sorted(map(str, mixed.collect())) == whole


def test_empty_table(spark):
    assert M.mix(rows_of(spark).limit(0)).count() == 0


def test_job(spark, odd):
    rows = M.mix_documents(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(r["taken"] <= 3 * r["size"] and r["taken"] == len(r["shards"]) * r["size"] for r in rows)
    assert abs(sum({r["source_size"]: r["target"] for r in rows}.values()) - sum(r["size"] for r in rows)) < 1e-3
