"""Quality rules whose cutoffs carry a guarantee against rejecting good text.

Fixed rules drop very short and very repetitive texts. The other rules compare
a rate (symbols a word, share of capitals, ...) with a cutoff that is chosen
from labelled documents: per stratum of languages, a cutoff is only used if an
exact binomial test shows that it rejects few good documents. Cutoffs of a rule
are tested from the mildest to the strictest and the first failure ends the
sequence, so no correction is needed within a rule; across rules and strata the
error probability is divided by their number (Bonferroni). With probability
1 - `error`, all cutoffs in use hold together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.texts import map_texts, read, stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words in a window that counts as repeated if the text has it twice.
WINDOW = 8
_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_capitals long, n_letters long, n_marks long")


@dataclass(frozen=True)
class Risk:
    """What the cutoffs have to guarantee, and where."""

    #: Share of a stratum's good documents that all rules together may reject.
    share: float = 0.05
    #: Probability that any guarantee fails.
    error: float = 0.1
    #: Languages with cutoffs of their own; all others, and null, are one more stratum.
    languages: tuple[str, ...] = ("en", "de", "fr", "es")
    #: Wrongly rejected documents that one rightly rejected document is worth.
    worth: float = 0.1
    #: Cutoffs tested per rule, evenly spaced up to the rule's highest.
    steps: int = 200


#: Rule name -> (rate, highest cutoff). A document fails if its rate is at or above the cutoff.
def rates() -> dict[str, tuple[Column, float]]:
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols_per_word": (per("n_symbols", "n_words"), 4.0),
        "marks_per_word": (per("n_marks", "n_words"), 2.0),
        "capital_share": (per("n_capitals", "n_letters"), 1.0),
        "repeated_line_share": (per("n_dup_lines", "n_lines"), 1.0),
        "repeated_word_share": (per("n_repeat_words", "n_words"), 1.0),
    }


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by windows that occur twice or more in the text, exactly.

    Words get numbers, then neighbouring numbers are paired and renumbered:
    after three rounds equal numbers mean equal windows of eight words.
    """
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    span = 1
    while span < window:
        if len(ids) <= span or len(numbers) == len(words):
            return 0
        _, ids, times = np.unique(ids[:-span] * len(words) + ids[span:], return_inverse=True, return_counts=True)
        span *= 2
        if len(times) == len(ids):
            return 0
    begins = np.flatnonzero(times[ids] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, begins, 1)
    np.add.at(edge, begins + window, -1)
    return int((np.cumsum(edge) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of `COUNTS` for one whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    having = lambda chars: len(data) - len(data.translate(None, chars))
    lines = [x for x in data.split(b"\n") if x.strip(_SPACE)]
    return (len(words), len(text or "") - having(_SPACE), having(_SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), having(_CAPITALS), having(_LETTERS), having(b"!?"))


def count_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """`keep` and the counts of `COUNTS` for every document."""
    return map_texts(docs, "text", keep, COUNTS,
                     lambda texts: list(zip(*map(text_counts, texts))) or [[]] * len(COUNTS.split(",")))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def stratum(risk: Risk) -> Column:
    return F.when(F.col("lang").isin(*risk.languages), F.col("lang")).otherwise(F.lit("other"))


def at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial of n draws with probability p."""
    i = np.arange(k + 1)
    choose = math.lgamma(n + 1) - np.array([math.lgamma(x + 1) + math.lgamma(n - x + 1) for x in i])
    return float(min(1.0, np.exp(choose + i * math.log(p) + (n - i) * math.log1p(-p)).sum()))


def safe_cutoff(good: np.ndarray, bad: np.ndarray, share: float, error: float, worth: float) -> int | None:
    """The step to cut at, or None.

    `good[i]` and `bad[i]` count labelled documents whose rate lies in step i.
    Of the steps shown to be safe, that with the best balance of rightly and
    wrongly rejected documents is taken, the mildest in a tie.
    """
    lost, caught = np.cumsum(good[::-1])[::-1], np.cumsum(bad[::-1])[::-1]
    best, best_gain = None, 0.0
    for step in range(len(good) - 1, 0, -1):
        if lost[step] > share * lost[0] or at_most(int(lost[step]), int(lost[0]), share) > error:
            break
        if (gain := worth * caught[step] - lost[step]) > best_gain:
            best, best_gain = step, gain
    return best


def fit_cutoffs(counted: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> dict[str, dict[str, float]]:
    """Per stratum, the cutoff of each rule that may be used safely.

    `counted` has doc_id, lang and the counts; `labels` has doc_id and quality
    (1 good, 0 bad, null ignored). All labelled documents that pass the fixed
    rules take part. The driver gets one row per stratum, rule and step. A
    stratum with too few labelled documents to show anything gets no cutoff.
    """
    rules = rates()
    known = counted.where(~base_failed()).join(
        labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("_good")), "doc_id")
    step = lambda rate, top: F.least(F.floor(rate / top * risk.steps), F.lit(risk.steps)).cast("int")
    seen = (known.select(stratum(risk).alias("stratum"), "_good", F.explode(F.array(*[
                F.struct(F.lit(name).alias("rule"), step(rate, top).alias("step"))
                for name, (rate, top) in rules.items()])).alias("r"))
            .groupBy("stratum", "r.rule", "r.step", "_good").count().collect())
    tables: dict[tuple[str, str], np.ndarray] = {}
    for r in seen:
        tables.setdefault((r["stratum"], r["rule"]), np.zeros((2, risk.steps + 1), np.int64))[
            int(r["_good"] == 1), r["step"]] += r["count"]
    tests = len(rules) * (len(risk.languages) + 1)
    found: dict[str, dict[str, float]] = {}
    for (where, rule), (bad, good) in sorted(tables.items()):
        cut = safe_cutoff(good, bad, risk.share / len(rules), risk.error / tests, risk.worth)
        if cut is not None:
            found.setdefault(where, {})[rule] = cut * rules[rule][1] / risk.steps
    return found


def kept(cutoffs: dict[str, dict[str, float]], risk: Risk = Risk()) -> Column:
    """Whether a counted document passes the fixed rules and its stratum's cutoffs."""
    rules, fails = rates(), F.lit(False)
    for where, cuts in cutoffs.items():
        for rule, cut in cuts.items():
            rate, top = rules[rule]
            fails |= (stratum(risk) == where) & (rate >= cut)
    return ~base_failed() & ~fails


def judge(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """Counts, fixed-rule result and verdict for every document.

    `docs` has doc_id, text and lang; other columns are ignored. Every row gets
    a result, repeated rows each their own; a null or empty text has no words
    and fails. An empty table gives an empty result.
    """
    counted = stored(count_texts(docs, ["doc_id", "lang"]), "quality_counts")
    cutoffs = fit_cutoffs(counted, labels, risk)
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base_failed().alias("base_failed"), kept(cutoffs, risk).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The documents that pass, with their columns as they were.

    The verdict is made from a row's own text, so repeated ids and null ids
    need no care.
    """
    cutoffs = fit_cutoffs(stored(count_texts(docs, ["doc_id", "lang"]), "quality_counts"), labels, risk)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["text"], docs["lang"])
    return count_texts(whole, ["doc", "lang"]).where(kept(cutoffs, risk)).select("doc.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: the quality verdict on every document, with cutoffs from the labels table."""
    return judge(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
