import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import spelling as S


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts: list, shortest: int, least: int) -> dict:
    """Every word against every other."""
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [o for o in words if one_letter_apart(w, o)] for w in words}
    form = {w: min(o, key=lambda x: (-words[x], x)) for w, o in near.items() if o}
    form = {w: f for w, f in form.items() if words[f] >= 2 * words[w]}

    def root(w: str) -> str:
        while w in form:
            w = form[w]
        return w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def got(df) -> dict:
    rows = df.collect()
    out = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("letters,lengths", [("ab", (4, 9)), ("abcé", (4, 7)), ("abcdefgh", (4, 6))])
def test_all_near_words_are_found(spark, letters, lengths):
    rng = np.random.default_rng(len(letters))
    words = ["".join(rng.choice(list(letters), rng.integers(*lengths, endpoint=True))) for _ in range(700)]
    texts = [" ".join(rng.choice(words, 300, p=(p := 1 / np.arange(1, 701)) / p.sum())) for _ in range(20)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long").repartition(4)
    assert got(S.variants(docs, shortest=4, least_count=1)) == plain_variants(texts, 4, 1)


def test_index_entries_are_not_broadcast(spark, capsys):
    S.near_words(spark.sql("select * from values ('colour', 3L), ('color', 3L) as t(word, n)")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_chains_and_odd_texts(spark):
    # an invented word that loses a letter at a time, each shorter one half as frequent
    chain = ["letterheadings"[:14 - i] for i in range(9)]
    texts = [" ".join(w for i, w in enumerate(chain) for _ in range(3 * 2 ** (8 - i))), None, "", "LETTERHEADINGS퟿x 中文 naïve,naive;naïve\x00naïve",
             "color colour " * 3, "z" * 40_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    told = plain_variants(texts, S.SHORTEST, S.LEAST_COUNT)
    assert told[chain[-1]][1] == chain[0] and told["color"] == (None, "color", 3, 1, None)
    assert got(S.variants(docs)) == told
    assert S.variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        S.variants(docs, shortest=3)


def test_documents(spark, sf0001):
    texts = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    assert got(S.spelling_variants(spark, sf0001)) == plain_variants(texts, S.SHORTEST, S.LEAST_COUNT)
