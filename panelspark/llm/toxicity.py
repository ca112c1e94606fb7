"""Toxicity by how well two Zstandard dictionaries compress a text.

Both dictionaries hold ordinary text; one also holds what sets toxic text apart.
A window of a few words that takes fewer bytes with the second speaks like the
toxic documents. How many windows save how much is turned into a probability,
fitted on labelled documents that the dictionaries were not made from.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.texts import map_texts, read, sampled

WINDOW_WORDS = 6
LEVEL = 3
ORDINARY_BYTES = 32_768
TOXIC_BYTES = 8_192
#: Labelled documents of each class that the model is fitted on, at most.
MAX_TRAINING_DOCS = 4_000
#: Bytes saved in a window are told apart up to this many.
_MOST_SAVED = 10
_BETWEEN_WORDS = re.compile(rb"[^\w\x80-\xff]+")


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    #: Weights of the features, the constant last.
    weights: tuple[float, ...]
    centre: tuple[float, ...]
    spread: tuple[float, ...]


class Scorer:
    """Measures texts with the two dictionaries. Made once a task, as compressors can't be sent."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        def compressor(content: bytes):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)

        self.plain = compressor(ordinary)
        self.marked = compressor(ordinary + b" " + toxic + b" ")

    def features(self, text: str | None) -> np.ndarray:
        """Shares of windows by bytes saved, their number, and the most bytes saved."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        counts = np.zeros(_MOST_SAVED + 1)
        for at in range(0, len(words), WINDOW_WORDS):
            window = b" %b " % b" ".join(words[at: at + WINDOW_WORDS])
            saved = len(self.plain.compress(window)) - len(self.marked.compress(window))
            counts[min(max(saved, 0), _MOST_SAVED)] += 1
        at_least = np.cumsum(counts[::-1])[::-1][1:]
        most = np.flatnonzero(counts)[-1] if words else 0
        return np.concatenate([np.sqrt(at_least / max(1.0, counts.sum())), np.log1p(at_least), [most, np.log1p(counts.sum())]])


def _word_counts(texts: list[str]) -> Counter:
    """In how many distinct texts each word occurs."""
    return Counter(w for t in set(texts) for w in set(_BETWEEN_WORDS.sub(b" ", t.lower().encode("utf-8", "surrogatepass")).split()))


def train_dictionaries(ordinary: list[str], toxic: list[str]) -> tuple[bytes, bytes]:
    """Contents of the two dictionaries, the most telling words last, where they are cheapest to refer to."""
    plain, marked = _word_counts(ordinary), _word_counts(toxic)
    n, m = max(1, len(set(ordinary))), max(1, len(set(toxic)))

    def distinct(word: bytes) -> float:
        """Standard errors by which the word's share of toxic texts exceeds that of ordinary ones."""
        share = (plain[word] + marked[word] + 1) / (n + m + 2)
        return (marked[word] / m - plain[word] / n) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))

    scores = {w: distinct(w) for w, times in marked.items() if times >= 3}
    telling = sorted((w for w, s in scores.items() if s > 5), key=lambda w: (scores[w], w))
    common = [w for w, _ in sorted(plain.items(), key=lambda x: (x[1], x[0])) if scores.get(w, 0) <= 5]
    return b" ".join(common)[-ORDINARY_BYTES:], b" ".join(telling)[-TOXIC_BYTES:]


def _fit_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression with a constant, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(labelled: list[tuple[str, int]]) -> ToxicityModel:
    """Fit on (text, 1 toxic or 0). Every other text makes the dictionaries, the rest calibrates."""
    half, rest = labelled[::2], labelled[1::2]
    ordinary, toxic = train_dictionaries([t for t, y in half if not y], [t for t, y in half if y])
    if not rest:  # nothing to learn from: every text scores even
        size = 2 * _MOST_SAVED + 2
        return ToxicityModel(ordinary, toxic, (0.0,) * (size + 1), (0.0,) * size, (1.0,) * size)
    scorer = Scorer(ordinary, toxic)
    x = np.array([scorer.features(t) for t, _ in rest])
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    weights = _fit_weights((x - centre) / spread, np.array([y for _, y in rest], float))
    return ToxicityModel(ordinary, toxic, tuple(weights.tolist()), tuple(centre.tolist()), tuple(spread.tolist()))


def training_rows(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCS) -> list[tuple[str, int]]:
    """Up to `most` texts of each class, picked by a hash of the id, in that order.

    The ids are picked first, so that only their texts are looked up and sent.
    """
    classes = [sampled(labels.where(F.col("toxic") == y).select("doc_id", "toxic").distinct(), most, "doc_id") for y in (0, 1)]
    picked = F.broadcast(classes[0].union(classes[1]))
    rows = docs.where("text is not null").select("doc_id", "text").join(picked, "doc_id").collect()
    return [(r["text"], r["toxic"]) for r in sorted(rows, key=lambda r: (r["doc_id"] * 0x9E3779B97F4A7C15 % 2**64, r["text"]))]


def score(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """`keep` and `score`, the probability that a whole text is toxic.

    Null and empty texts have no windows and get the score of that. Every row
    is scored by itself, so repeated rows and ties need no care.
    """
    def measure(texts: list[str | None]) -> list[list[float]]:
        scorer = Scorer(model.ordinary, model.toxic)
        x = np.array([scorer.features(t) for t in texts]).reshape(len(texts), -1)
        if not len(texts):
            return [[]]
        z = ((x - np.array(model.centre)) / np.array(model.spread)) @ np.array(model.weights[:-1]) + model.weights[-1]
        return [(1 / (1 + np.exp(-np.clip(z, -30, 30)))).tolist()]

    return map_texts(docs, "text", keep, "score double", measure)


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: toxicity of every document; a fifth of the labelled ones, by their id's checksum, is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, base_dir, "documents")
    model = train(training_rows(docs, read(spark, base_dir, "labels").where(~held_out)))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
