"""Judging web addresses by rules, and by the words in them where no rule fits.

Host names run words together. Word frequencies, counted in the running text of
the pages, split them: Viterbi finds the likeliest row of words that spells a
name. A multinomial naive Bayes model then weighs the words of host and path.
"""

from __future__ import annotations

import html
import math
import re
import string
from collections import ChainMap, Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.texts import map_texts, read, stored

#: (host, path, verdict). A rule holds for the host and its subdomains where the path begins so; the longest wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
LONGEST_WORD = 24
#: The labelled table's words make up at least this share of all words, so that they stay known beside any amount of text.
LABELLED_SHARE = 0.001

#: A small labelled table of made-up addresses.
BLOCKED = (
    "casino-win.test/bonus/spins", "bestcasino.test/win/jackpot", "free-bets.test/odds", "sportbets.test/free/bonus",
    "cheap-pills.test/buy/now", "pills-online.test/cheap/viagra", "adult-x.test/videos/xxx", "hot-adult-cams.test/live",
    "spam-farm.test/links", "link-farm.test/spam/seo", "ads-track.test/click", "track-ads.test/pixel/click",
    "poker-bonus.test/play", "lottery-win.test/claim/prize", "payday-loans.test/fast/cash", "replica-watches.test/cheap",
)
ALLOWED = (
    "city-library.test/opening/hours", "school-news.test/articles/science", "blog.garden-notes.test/spring/tomatoes",
    "university.test/research/papers", "weather-report.test/today", "health-office.test/advice/travel",
    "museum.test/art/exhibitions", "www.train-times.test/map", "recipes.test/bread/index", "history-forum.test/thread",
    "m.local-paper.test/sports/results", "docs.software.test/manual/install", "music-school.test/courses",
    "books.test/reviews/novels", "www.parliament.test/debates", "nature-park.test/visit",
)
#: Parts of names that say where a page is, not what it is about.
_PLACES = frozenset("www m com net org test example html htm index en de fr es".split())

_MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1[^>]*>?|\Z)|<!--.*?(?:-->|\Z)|</?[a-z!?][^>]*>?", re.I | re.S)
#: Addresses within a text, whose names are what has to be split.
_ADDRESS = re.compile(r"(?<!\S)\S*?(?:\w\.\w|://|@)\S*")
_NAME = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class AddressModel:
    #: Natural logarithm of each word's share of all words.
    words: dict[str, float]
    unseen: float
    #: By how much a word speaks for blocking, as log odds; `other` for words in neither class.
    odds: dict[str, float]
    other: float


def host(url: Column) -> Column:
    """What follows the first :// up to / ? or #, with A-Z lower-cased; empty without one or for null."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host_: Column, path_: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path in one, and its verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: len(r[0] + r[1]))
    fits = lambda h, p: ((host_ == h) | host_.endswith("." + h)) & path_.startswith(p)
    choose = lambda value: reduce(lambda rest, r: F.when(fits(r[0], r[1]), F.lit(value(r))).otherwise(rest), ordered, F.lit(None).cast("string"))
    return choose(lambda r: r[0] + r[1]), choose(lambda r: r[2])


def running_words(page: str) -> list[str]:
    """The lower-case words that a reader of the HTML `page` sees, without those of addresses."""
    return _NAME.findall(_ADDRESS.sub(" ", html.unescape(_MARKUP.sub(" ", page))).lower())


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the running text of all `pages` (html)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for page in batch.column(0):
                found.update(running_words(page.as_py() or ""))
            kept = {w: n for w, n in found.items() if len(w) <= LONGEST_WORD}
            yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    return pages.select("html").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def split_name(name: str, words: dict[str, float], unseen: float) -> list[str]:
    """The likeliest words that spell `name`. Unknown stretches are words too, dearer by each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[begin][0] + words.get(name[begin:end], unseen - 2.5 * (end - begin)), begin)
                        for begin in range(max(0, end - LONGEST_WORD), end)))
    parts, end = [], len(name)
    while end:
        parts.append(name[best[end][1]: end])
        end = best[end][1]
    return parts[::-1]


def address_words(address: str, words: dict[str, float], unseen: float) -> list[str]:
    return [w for name in _NAME.findall(address.lower()) if name not in _PLACES for w in split_name(name, words, unseen) if len(w) > 1]


def train(counts: dict[str, int], total: int | None = None, blocked=BLOCKED, allowed=ALLOWED) -> AddressModel:
    """Fit the splitter on word counts and the labelled table, the classes on the table.

    `total` is the number of words in the text, if `counts` has only some of them.
    """
    total = sum(counts.values()) if total is None else total
    labelled = Counter(name for address in (*blocked, *allowed) for name in _NAME.findall(address))
    times = max(1.0, LABELLED_SHARE * total / labelled.total())
    total += times * labelled.total()
    known = {w: counts.get(w, 0) + times * labelled[w] for w in counts.keys() | labelled.keys()}
    shares, unseen = {w: math.log(n / total) for w, n in known.items()}, -math.log(total)
    bad, good = (Counter(w for a in table for w in address_words(a, shares, unseen)) for table in (blocked, allowed))
    size = len(bad | good) + 1
    share = lambda n, of: math.log((n + 1) / (of.total() + size))
    odds = {w: share(bad[w], bad) - share(good[w], good) for w in bad | good}
    return AddressModel(shares, unseen, odds, 0.0)


def pieces(name: Column) -> Column:
    """All different stretches of `name` that can be a word."""
    ends = lambda at: F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length(name) - at + 1))
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda at: F.transform(ends(at), lambda n: F.substring(name, at, n)))))


def fitted(spark: SparkSession, words: DataFrame) -> AddressModel:
    """The model by the counts in `words` (word, n), of which it holds those that the labelled table needs."""
    names = sorted({name for address in (*BLOCKED, *ALLOWED) for name in _NAME.findall(address)})
    needed = spark.createDataFrame([(n,) for n in names], "name string").select(F.explode(pieces(F.col("name"))).alias("word")).distinct()
    counts = {r["word"]: r["n"] for r in words.join(F.broadcast(needed), "word").collect()}
    return train(counts, words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])


def name_weights(names: DataFrame, words: DataFrame, model: AddressModel) -> DataFrame:
    """(name, weight): by how much the words in each different `name` speak for blocking.

    A name is split by the counts of its own pieces, so no task holds all words.
    """
    found = (names.select("name", F.explode(pieces(F.col("name"))).alias("word")).join(words, "word")
             .groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("found")))

    def measure(told: list[dict]) -> list[list[float]]:
        weights = []
        for row in told:
            own = {f["word"]: math.log(f["n"]) + model.unseen for f in row["found"] or ()}
            spelt = address_words(row["name"], ChainMap(model.words, own), model.unseen)
            weights.append(float(sum(model.odds.get(w, model.other) for w in spelt)))
        return [weights]

    told = names.join(found, "name", "left").select("name", F.struct("name", "found").alias("told"))
    return map_texts(told, "told", ["name"], "weight double", measure)


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, the rule that fits and the verdict for every row of `pages` (page_id, url, html).

    Where no rule fits, an address is blocked if its words speak for it, and
    allowed in a tie; so null, empty and wordless addresses are allowed. Without
    a column html, names are split by the words of the labelled table alone.
    """
    spark = pages.sparkSession
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), said.alias("said"), F.concat("host", "path").alias("address"))
    words = stored(word_counts(pages), "running_words") if "html" in pages.columns else spark.createDataFrame([], "word string, n long")
    model = fitted(spark, words)
    # all other names weigh nothing, however they are split
    telling = "|".join(sorted(w for w, odds in model.odds.items() if odds))
    names = F.filter(F.split(F.lower("address"), r"[^\p{L}]+"), lambda n: n.rlike(telling) & ~n.isin(*_PLACES))
    named = ruled.where("said is null").select("address").distinct().select("address", F.explode(names).alias("name"))
    weights = name_weights(named.select("name").distinct(), words, model)
    # rounded, as the order of a sum may change its last digits
    blocked = (named.join(weights, "name").groupBy("address").agg(F.round(F.sum("weight"), 9).alias("weight"))
               .where("weight > 0").select("address", F.lit("block").alias("guess")))
    return ruled.join(blocked, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("said", "guess", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: whether to keep or block every page's address."""
    return judge(read(spark, base_dir, "pages"))
