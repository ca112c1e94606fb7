"""Spelling variants: words of a corpus that differ in one letter, grouped under the usual form.

Each word has a prefix, its three rarest pairs of letters, and in it two pivots
that don't overlap. One inserted, deleted or replaced letter can spoil only one
pivot, so of two near words one has a pivot that lies in the other's prefix. That
join finds all near words, and few others, as the pairs are rare ones.

The changed letter lies before or behind the shared pair, near to it or far from
it. Index entries carry the letters that each case leaves as they are, which ties a
pair to its place and keeps entries small in a vocabulary of any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.texts import read, stored

SHORTEST = 5
LEAST_COUNT = 3
#: A form is at least so many times as frequent as its variant.
MORE_FREQUENT = 2
#: Letters beside a pair that count as near to it.
NEAR = 3
#: Distinct words that a task counts before it hands them on.
_MOST_COUNTED = 200_000
#: Words whose index entries are made at a time.
_AT_ONCE = 2_000
#: Latin-1 bytes: letters in lower case (only A to Z have another), all else a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The runs of letters (A to Z and U+00C0 to U+00FF) of a whole text, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def vocabulary(docs: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): words of at least `shortest` letters that all texts of `docs` hold at least `least_count` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def handed_over() -> pa.RecordBatch:
            long = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= shortest]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > _MOST_COUNTED:
                    yield handed_over()
        yield handed_over()

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def pair_order(words: DataFrame) -> dict[str, int]:
    """The place of each pair of letters among all, rare ones first. 90 letters make 8,100 pairs at most."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counted = words.select(F.explode(pairs).alias("pair")).groupBy("pair").count().collect()
    return {pair: i for i, (_, pair) in enumerate(sorted((n, pair) for pair, n in counted))}


def prefix(word: str, order: dict[str, int]) -> tuple[list[int], int]:
    """Where the word's three rarest pairs of letters begin, with repeats of these, and the third one's place in the order."""
    places = [order[word[i: i + 2]] for i in range(len(word) - 1)]
    last = sorted(places)[2]
    return [i for i, place in enumerate(places) if place <= last], last


def pivots(word: str, begins: list[int], order: dict[str, int]) -> tuple[int, int]:
    """The two pairs of a prefix that don't overlap and are rarest together.

    One pass from the left: the best partner of a pair is the rarest that ended before it.
    """
    place = {i: order[word[i: i + 2]] for i in begins}
    best, rarest, waiting = None, None, []
    for i in begins:
        waiting.append(i)
        while waiting[0] <= i - 2:
            ended = waiting.pop(0)
            rarest = ended if rarest is None or place[ended] < place[rarest] else rarest
        if rarest is not None and (best is None or place[rarest] + place[i] < best[0]):
            best = place[rarest] + place[i], rarest, i
    return best[1:]


def spared(word: str, begin: int, shifts: tuple[int, ...]) -> Iterator[str]:
    """What a change outside the pair at `begin` leaves of the word, for each place where it can be.

    A near change may move the letters behind it: `shifts` says by how many.
    """
    for side, letters, end in (">", word, begin + 2), ("<", word[::-1], len(word) - begin):
        if len(letters) >= end + NEAR:
            yield f"{side}far {letters[:end + NEAR]}"
        for rest in {letters[end + NEAR + s:] for s in shifts}:
            yield f"{side}near {letters[:end]} {rest}"


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two words of `words` (word, n) that differ by one letter, both ways round.

    Words must be distinct and of at least four letters.
    """
    order = pair_order(words)

    def entries(of_pivots: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (whole.slice(at, _AT_ONCE) for whole in batches for at in range(0, len(whole), _AT_ONCE)):
                rows = []
                for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    begins, last = prefix(word, order)
                    for i in pivots(word, begins, order) if of_pivots else begins:
                        rows += [(key, word, n, last) for key in spared(word, i, (0,) if of_pivots else (-1, 0, 1))]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int32()))],
                                                 names=["key", "word", "n", "last"])

        return words.select("word", "n").mapInArrow(run, "key string, word string, n long, last int")

    # entries are many times the size of the words, from which Spark guesses theirs: never broadcast them
    pivot, other = entries(True).hint("merge").alias("p"), entries(False).hint("merge").alias("o")
    found = (pivot.join(other, "key").where("p.last <= o.last and p.word <> o.word and levenshtein(p.word, o.word, 1) = 1")
             .selectExpr("p.word", "p.n", "o.word as other", "o.n as other_n"))
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                                                     F.col("word").alias("other"), F.col("n").alias("other_n")))
    return found.select(F.inline(both)).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for `forms` (word, form): where following the forms ends. Each round doubles the steps taken."""
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        on = now.select(F.col("word").alias("at"), F.col("root").alias("next"))
        then = stored(now.join(on.hint("merge"), F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        now = then.select("word", "root")
        if then.where("moved").isEmpty():
            return now


def variants(docs: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT, more_frequent: float = MORE_FREQUENT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the vocabulary of `docs` (text).

    `form` is the most frequent near word (of equals, the first in code-point
    order) if it is `more_frequent` times as frequent as the word, else null; `root`
    is the end of the chain of forms, the word itself if it has none. Null and
    empty texts have no words, repeated rows count again, other columns are
    ignored, and an empty table gives an empty result.
    """
    if shortest < 4 or more_frequent <= 1:
        raise ValueError("words need at least four letters, and forms must be more frequent than their variants")
    words = stored(vocabulary(docs, shortest, least_count), "spelling_words")
    best = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), F.col("other")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = F.when(F.col("best.other_n") >= more_frequent * F.col("n"), F.col("best"))
    near = stored(near.select("word", "n_near", chosen.alias("chosen")), "spelling_near")
    ends = roots(near.where("chosen is not null").select("word", F.col("chosen.other").alias("form")))
    return words.join(near.hint("merge"), "word", "left").join(ends.hint("merge"), "word", "left").select(
        "word", F.col("chosen.other").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("chosen.other_n").alias("form_n"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: the spelling variants among the words of all documents."""
    return variants(read(spark, base_dir, "documents"))
