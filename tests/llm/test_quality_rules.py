import math
import random
import re

import numpy as np
import pytest

from panelspark.llm import quality_rules as Q


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_counts_match_a_plain_version():
    rng = random.Random(3)
    texts = ["", " \n\t", "é x # <b>", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 40, "one\n\none\r\none"]
    for _ in range(150):
        texts.append("".join(rng.choice(["a", "b", "ü", "c#"]) + rng.choice([" ", " ", "\n", "\x0b", ""]) for _ in range(rng.randrange(90))))
    for text in texts:
        assert Q.text_counts(text)[:5] == plain_counts(text), text


def test_binomial_bound_is_exact():
    for k, n, p in ((0, 50, 0.1), (3, 40, 0.05), (40, 40, 0.3)):
        assert math.isclose(Q.at_most(k, n, p), sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_cutoff_needs_enough_labels_and_a_gain():
    good, bad = np.array([2000, 0, 0, 0]), np.array([5, 0, 30, 0])
    assert Q.safe_cutoff(good, bad, 0.01, 0.01, 0.1) == 2
    assert Q.safe_cutoff(good // 20, bad, 0.01, 0.01, 0.1) is None
    assert Q.safe_cutoff(good, np.array([35, 0, 0, 0]), 0.01, 0.01, 0.1) is None


def test_cutoffs_rarely_reject_more_than_promised():
    """Over many drawn holdouts, the true share rejected exceeds the limit at most as often as allowed."""
    rng, failures = np.random.default_rng(1), 0
    truth = np.array([0.9, 0.05, 0.03, 0.015, 0.005])  # share of good documents by step
    for _ in range(300):
        good = rng.multinomial(3000, truth)
        cut = Q.safe_cutoff(good, np.array([0, 5000, 5000, 5000, 5000]), 0.03, 0.1, 1.0)
        failures += cut is not None and truth[cut:].sum() > 0.03
    assert failures <= 45


@pytest.fixture(scope="module")
def judged(spark):
    plain = lambda i: " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(30))
    rows = [(i, plain(i), "en", "kept name") for i in range(1500)]
    rows += [(i, " ".join(f"{w}$$$" for w in plain(i).split()), "en", "x") for i in range(1500, 1560)]
    rows += [(9000, None, "en", "x"), (9001, "", None, "x"), (9002, "few words", "en", "x"), (9003, plain(1) + " a%%%" * 1, "xx", None),
             (None, plain(3), None, "x"), (5, plain(5), "en", "again"), (9004, "same old words in one long line of text " * 50, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    labels = spark.createDataFrame([(i, int(i < 1500), 0) for i in range(1560)] + [(9001, None, None)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_verdicts(judged):
    rows = Q.judge(*judged).collect()
    assert len(rows) == judged[0].count()
    got = {r["doc_id"]: r for r in rows}
    assert all(got[i]["kept"] for i in range(1500)) and not any(got[i]["kept"] for i in range(1500, 1560))
    assert not any(got[i]["base_failed"] for i in range(1560))
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (9000, 9001, 9002, 9004))
    assert got[9003]["kept"] and got[None]["kept"]


def test_filter_keeps_rows_as_they_were(judged):
    kept = Q.keep_good(*judged)
    assert kept.dtypes == judged[0].dtypes
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in judged[0].collect() if r["doc_id"] is None or r["doc_id"] < 1500 or r["doc_id"] == 9003)


def test_empty_tables(spark, judged):
    docs, labels = judged
    assert Q.judge(docs.limit(0), labels).count() == 0
    assert Q.keep_good(docs.limit(0), labels.limit(0)).count() == 0
    assert Q.judge(docs, labels.limit(0)).where("kept").count() == 1563
