"""Personal data in texts: exact patterns, and a conditional random field for the rest.

E-mail addresses, IP addresses, payment cards and phone numbers mostly follow
fixed patterns. Names, street addresses, keys and passwords don't, nor do
national phone numbers or addresses with other letters; these are found by a
linear-chain conditional random field that looks at the shapes and letters of a
word and its neighbours. It is trained from a small table of labelled sentences
and decodes every word, many texts side by side.
"""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.texts import map_texts, read

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret", "name", "address")
LABELS = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))
#: A word feature counts if the labelled sentences have it so often; rarer ones only name single values.
LEAST_SEEN = 4
#: Texts are decoded together up to so many characters, or one by one if longer.
TOGETHER = 1_000_000

_AFTER_AT = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match never begins within a run of digits, which spares trying each of them
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Matches of local part, @ and dotted host, leftmost first, found from each @ outwards."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and (c := text[begin - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            begin -= 1
        if begin < at and (host := _AFTER_AT.match(text, at + 1)):
            end = host.end()
            found.append(("email", begin, end))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the patterned kinds: kind, begin, end (exclusive), by kind and begin.

    Per kind, matches are leftmost and don't overlap; one that fails its check
    (parts up to 255, card checksum, number of digits) is dropped as a whole.
    """
    spans = _emails(text)
    if not _DIGITS.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return spans


def shape(word: str) -> str:
    """The word's form: capitals A, small letters a, digits 0, runs shortened; long mixtures of letters and digits are X."""
    core = word.strip("\"'()[]{}<>,;:!?*#$%&|.=")
    if len(core) >= 16 and core.isascii() and re.fullmatch(r"[A-Za-z0-9_+/=-]+", core) and _DIGITS.search(core) and re.search("[A-Za-z]", core):
        return f"X{min(len(core) // 8, 8)}"
    if core.isalpha() and (core.islower() or core[1:].islower()):
        return f"{'a' if core.islower() else 'Aa'}/{min(len(core), 20)}"
    form = re.sub(r"0+", "0", re.sub(r"a+", "a", re.sub(r"A+", "A", "".join(
        "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in core[:40]))))
    return f"{form[:12]}/{min(len(core), 20)}"


FIRST_NAMES = (
    "Anna Maria Peter Paul John James Mary Robert Michael Linda David Sarah Thomas Laura Daniel Julia Martin Emma Lucas Sofia "
    "Hans Karl Ursula Jürgen Claudia Stefan Pierre Jean Marie Camille Luc Chloé José Carmen Carlos Lucía Miguel Elena Pablo Ana "
    "Oliver William Emily George Alice Richard Susan Karen Kevin Brian Helen Andrew Rachel Steven Olivia Jessica Henry "
    "Wolfgang Monika Sabine Andreas Katrin Uwe Heike François Nicolas Sophie Isabelle Antoine Javier Pilar Diego Isabel Rosa "
    "Mohammed Fatima Ahmed Aisha Omar Wei Ming Yuki Hiroshi Priya Raj Igor Olga Ivan Natasha Giulia Marco Paolo João Ingrid Lars").split()
_FIRST_NAMES = frozenset(map(str.lower, FIRST_NAMES))


def word_features(word: str) -> tuple[list[str], ...]:
    """What a word tells of itself, of the word after it, of the one before it and of the next but one."""
    whole, core = shape(word), word.strip("\"'()[]{}<>,;:!?*#$%&|.=").lower()[:40]
    form = whole.partition("/")[0]
    mark = lambda c: "a" if c.isalnum() else c
    return ([f"0 {whole}", f"0s {form}", f"0w {core}", f"0e {core[-6:]}", f"0q {mark(word[:1])}", f"0@ {'@' in core}", f"0n {core in _FIRST_NAMES}",
             f"0k {core.rpartition('=')[0][-8:]}", "constant"],
            [f"-1 {form}", f"-1w {core}", f"-1n {core in _FIRST_NAMES}", f"m {mark(word[-1:])}"], [f"+1 {form}", f"+1w {core}"], [f"-2w {core}"])


#: Columns of the four lists in a row of all features.
_PARTS = [range(end - len(part), end) for part, end in zip(word_features(""), accumulate(map(len, word_features(""))))]


def _transitions() -> np.ndarray:
    """Costs that let I- follow only its own kind; row before column."""
    cost = np.zeros((len(LABELS), len(LABELS)))
    for j, label in enumerate(LABELS):
        if label[0] == "I":
            cost[[i for i, before in enumerate(LABELS) if before[1:] != label[1:] or before == "O"], j] = -1e4
    return cost


@dataclass(frozen=True)
class TaggerModel:
    #: Row of each feature in `emit`; unknown features have row 0, which weighs nothing.
    rows: dict[str, int]
    #: Weight of each feature and label, and of each label after another.
    emit: np.ndarray
    move: np.ndarray


def _begin_costs() -> np.ndarray:
    return np.array([-1e4 if label[0] == "I" else 0.0 for label in LABELS])


def train(sentences: list[tuple[str, list[Span]]], steps: int = 150, rate: float = 0.3, penalty: float = 1e-3) -> TaggerModel:
    """Fit by gradient steps on the likelihood of the labelled sentences' label chains.

    Forward and backward sums run over all sentences at once, padded to the longest.
    """
    chains = [[m for m in _WORD.finditer(text)] for text, _ in sentences]
    n, longest, k = len(chains), max(map(len, chains)), len(LABELS)
    told = []
    for found in chains:
        words = [word_features(w) for w in ("", "", *(m[0] for m in found), "")]
        told.append([words[t][0] + words[t - 1][1] + words[t + 1][2] + words[t - 2][3] for t in range(2, len(words) - 1)])
    often = Counter(f for chain in told for word in chain for f in word)
    index = {f: i for i, f in enumerate((f for f, times in often.items() if times >= LEAST_SEEN), 1)}
    feats = np.zeros((n, longest, len(told[0][0])), np.int64)
    gold, real = np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    for i, (found, (_, spans)) in enumerate(zip(chains, sentences)):
        for t, m in enumerate(found):
            feats[i, t], real[i, t] = [index.get(f, 0) for f in told[i][t]], True
            for kind, begin, end in spans:
                if m.start() < end and m.end() > begin:
                    gold[i, t] = LABELS.index(f"{'B' if m.start() <= begin else 'I'}-{kind}")
    flat = feats[real].ravel()
    order = np.argsort(flat, kind="stable")
    present, begins = np.unique(flat[order], return_index=True)
    emit, move, barred = np.zeros((len(index) + 1, k)), np.zeros((k, k)), _transitions()
    seen_emit, seen_move = np.full_like(emit, 1e-6), np.full_like(move, 1e-6)
    total = lambda x, axis: (top := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis=axis))
    rows = np.arange(n)
    for _ in range(steps):
        score = emit[feats].sum(axis=2)
        step = move + barred
        ahead, back = np.zeros((n, longest, k)), np.zeros((n, longest, k))
        ahead[:, 0] = score[:, 0] + _begin_costs()
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], total(ahead[:, t - 1, :, None] + step, 1) + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(real[:, t + 1, None], total(step + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2), back[:, t + 1])
        norm = total(ahead[:, -1], 1)
        g_emit, g_move = -penalty * n * emit, -penalty * n * move
        wrong = -np.exp(ahead + back - norm[:, None, None])
        wrong[rows[:, None], np.arange(longest), gold] += 1
        g_emit[present] += np.add.reduceat(wrong[real][order // feats.shape[2]], begins)
        g_emit[0] = 0
        for t in range(1, longest):
            on = real[:, t]
            pair = ahead[:, t - 1, :, None] + step + (score[:, t] + back[:, t])[:, None, :] - norm[:, None, None]
            g_move -= np.exp(pair[on]).sum(axis=0)
            np.add.at(g_move, (gold[on, t - 1], gold[on, t]), 1)
        seen_emit += g_emit**2
        seen_move += g_move**2
        emit += rate * g_emit / np.sqrt(seen_emit)
        move += rate * g_move / np.sqrt(seen_move)
    return TaggerModel(index, emit, move)


def word_scores(chains: list[list[str]], model: TaggerModel, features) -> np.ndarray:
    """The labels' scores for every word of the chains, one after another. `features` gives the rows of a word's features."""
    ids: dict[str, int] = {"": 0}
    at = np.array([ids.setdefault(w, len(ids)) for chain in chains for w in ("", "", *chain, "")])
    rows, emit = np.frombuffer(b"".join(map(features, ids)), np.int32).reshape(len(ids), -1), model.emit.astype(np.float32)
    own, before, after, second = (sum(emit[rows[:, f]] for f in part) for part in _PARTS)
    score = own[at]
    score[1:] += before[at[:-1]]
    score[:-1] += after[at[1:]]
    score[2:] += second[at[:-2]]
    return score


def decode(chains: list[list[str]], model: TaggerModel, features=None) -> list[np.ndarray]:
    """The likeliest labels of each chain of words, by Viterbi over all chains at once.

    Chains go by falling length, so each step works on those that reach it.
    """
    order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
    lengths = np.array([len(chains[i]) for i in order])
    score = word_scores([chains[i] for i in order], model, features or known_features(model))
    first = np.cumsum(lengths + 3) - lengths - 1
    step = (model.move + _transitions()).astype(np.float32)
    reach = [int(x) for x in np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")]
    bests = [score[first].T + _begin_costs().astype(np.float32)[:, None]]
    for t in range(1, len(reach)):
        on = reach[t]
        bests.append((bests[-1][:, None, :on] + step[:, :, None]).max(axis=0) + score[first[:on] + t].T)
    labels = np.zeros(len(score), np.int8)
    after = np.zeros(0, np.int64)
    for t in range(len(reach) - 1, -1, -1):
        ways = bests[t]
        ways[:, :len(after)] += step[:, after]
        after = ways.argmax(axis=0)
        labels[first[:reach[t]] + t] = after
    out: list[np.ndarray] = [labels[:0]] * len(chains)
    for i, begin, length in zip(order, first, lengths):
        out[i] = labels[begin: begin + length]
    return out


def known_features(model: TaggerModel):
    """A function from a word to the rows of its features in the model, as the bytes of 32-bit numbers; it remembers the latest words."""
    return lru_cache(1 << 17)(lambda word: np.array([model.rows.get(f, 0) for part in word_features(word) for f in part], np.int32).tobytes())


def is_valid(kind: str, value: str) -> bool:
    """Whether a find can be what it is taken for: a card's checksum, an IP address's parts, a phone number's length, a house number."""
    digits = "".join(_DIGITS.findall(value))
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value))
        except ValueError:
            return False
    if kind == "name":  # within one sentence
        return not re.search(r"\w{3}[^\w\s'’-]", value)
    if kind == "address":
        return digits != "" and len(value.split()) <= 8
    return {"card": 13 <= len(digits) <= 19 and passes_luhn(digits), "phone": 7 <= len(digits) <= 15, "email": "@" in value}.get(kind, True)


def tagged_spans(texts: list[str], model: TaggerModel, features=None) -> list[list[Span]]:
    """Spans that the model finds in each text, without quotes and marks around them."""
    features = features or known_features(model)
    found: list[list[Span]] = [[] for _ in texts]
    group, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if group and size + len(texts[i]) > TOGETHER:
            _tag(texts, group, model, features, found)
            group, size = [], 0
        group.append(i)
        size += len(texts[i])
    _tag(texts, group, model, features, found)
    return found


def _tag(texts: list[str], group: list[int], model: TaggerModel, features, found: list[list[Span]]) -> None:
    """Add the finds in the texts numbered `group` to `found`."""
    chains = [(i, words) for i in group if (words := _WORD.findall(texts[i]))]
    for (i, _), labels in zip(chains, decode([words for _, words in chains], model, features) if chains else []):
        if not labels.any():
            continue
        text, spans = texts[i], [m.span() for m in _WORD.finditer(texts[i])]
        for t in np.flatnonzero(labels):
            label = LABELS[labels[t]]
            if label[0] != "B":
                continue
            last = t
            while last + 1 < len(labels) and LABELS[labels[last + 1]] == f"I-{label[2:]}":
                last += 1
            begin, end = spans[t][0], spans[last][1]
            begin = text.find("=", begin, end - 8) + 1 or begin  # name=value
            while begin < end and not (text[begin].isalnum() or text[begin] == "+"):
                begin += 1
            while end > begin and not text[end - 1].isalnum():
                end -= 1
            if begin < end:
                found[i].append((label[2:], begin, end))


#: Made-up sentences. A name in braces is a value of that kind; the others, such as {year} or {word}, are not personal.
SENTENCES = (
    "write to {email} for details", "contact: {email} or {phone}", "her address is {email}, she said",
    "the server {ip} is down", "request from {ip} at {count} ms", "blocked {ip} and {ip} today",
    "card {card} was charged", "pay with {card} please", "numbers {card} and {card} were leaked",
    "call {phone} before noon", "reach us at {phone} or by mail", "phone {phone} , room {count}",
    'token = "{secret}" was committed', "api_key: {secret}", 'password = "{secret}"', "set SECRET={secret} in the file",
    "the key {secret} has to be renewed", "TOKEN = \"{secret}\"!! AND MORE", 'auth "{secret}"### of the job',
    "in {year} the company grew", "licensed under version {version} of the terms", "see page {count} of {count}",
    "about {count} people came in {year}", "model {code} costs {count} euros", "chapter {version} , part {count}.",
    "released under {code} {version}.", "nothing to see here at all",
    'password = "{phrase}" was set', "password: {phrase}", "set PASSWORD={phrase} in the file", 'the passwort = "{phrase}"',
    "my password is {phrase}", "{setting}={phrase}", "{word} {setting}={phrase} {word}", "{setting}: {phrase}", "the password is {short} and {word}",
    "my name is {name} and I live here", "Mr. {name} said so", "Dear {name}, thank you", "signed by {name} in {year}", "Dr. {name} will see you",
    "my name is {person} and I live here", "Mr. {person} said so", "Mrs. {person} {word} {word}", "Dear {person}, thank you", "signed by {person} in {year}",
    "Dr. {person} will see you", "Frau {person} {word} {word}", "Herr {person} {word}", "Mr. {surname} said so", "Dear Mrs. {surname}, thank you", "my name is {first}.", "Dr. {surname} {word}", "Frau {surname} {word}",
    "{name} lives at {address}", "{word} {word} {name} {word} {word}", "we met {name} and {name} today", "Frau {name} {word} {word}",
    "send it to {address}, please", "she lives at {address} with {name}", "{word} {word} {address} {word}", "our office: {address}",
    "call {national} before noon", "tel. {national} or {email}", "phone: {national}", "reach me at {national} today",
    "{title} {word} {word} {word}, {word} {title} {word}.", "{word} {title} {title} {word} {word}", "{word}. {title} {word}: {word} {word}",
    "{title}. {title} {word} {count} {word}", "{title} {title} {title}", "{word} | {word} | {title} | {word}", "{word} {word}### {word} {digits}$$$ {word}",
    "{word} \"{word}\" {word} ({word}) {title}!", "the password was changed by {word}", "the name of the {word} is {word}", "{title} {count} {title} {word}",
    "{word} {word}. {title}. {title} {word} {word}", "{word}. {title}.\n{title}. {title}. {word} {title}.", "{title}. {title}. {title}. {title}. {title}.",
    "{word}*** {title}*** {word} {title}### {title} {word}", "{title}, {title} {word}. {title} {word}, {title}", "{title} {title} {title} {title} {title} {title} {word}",
    "{word} {title}. {title} {word} {word}.\n{title} {word}", "{word}. {title} {title} {title}. {word}", "{title}.%%% {title} {word}&&& {title}",
    "{word} {digits} {word} {digits}", "{word}, {word} {word}; {word} {year} {title}, {title} {word}",
)
#: Values whose kind has another name than they have.
_KIND_OF = {"phrase": "secret", "national": "phone", "person": "name", "surname": "name", "first": "name"}
_SYLLABLES = "ka lo mi sen ter dra vu pon the er ing on ge ver un ción ré eau ment is st an ß ä or".split()


def labelled_sentences(times: int = 12, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """A small labelled table: each of `SENTENCES` filled in `times` times with made-up values."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice(_SYLLABLES) for _ in range(rng.randrange(1, 5)))
    title = lambda: word().capitalize()
    streets = (lambda: f"{rng.randrange(1, 300)} {title()} {rng.choice(['Street', 'Road', 'Avenue', 'Lane', 'Drive'])}", lambda: f"{title()}straße {rng.randrange(1, 300)}",
               lambda: f"{title()}straße {rng.randrange(1, 300)}, {digits(5)} {title()}",
               lambda: f"{rng.randrange(1, 300)} rue {title()}", lambda: f"Calle {title()} {rng.randrange(1, 300)}")
    values = {
        "word": word, "title": title, "digits": lambda: digits(rng.choice([5, 8, 12, 16])), "address": lambda: rng.choice(streets)(),
        "name": lambda: f"{rng.choice(FIRST_NAMES)} {rng.choice(['', '', rng.choice(FIRST_NAMES) + ' '])}{title()}", "person": lambda: f"{title()} {title()}", "surname": title, "first": lambda: rng.choice(FIRST_NAMES),
        "setting": lambda: rng.choice(["PASSWORD", "DB_PASSWORD", "password", "passwd", "pwd"]), "short": lambda: rng.choice(["wrong", "weak", "new", "too short"]),
        "phrase": lambda: "".join(rng.choice(_SYLLABLES) for _ in range(rng.randrange(4, 9))),
        "national": lambda: rng.choice([f"0{digits(rng.randrange(2, 5))} {digits(rng.randrange(6, 9))}", f"0{digits(3)}/{digits(7)}", f"0{digits(3)}-{digits(6)}",
                                        f"{digits(3)}-{digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}"]),
        "email": lambda: f"{rng.choice(['anna', 'info', 'j.doe', 'kim', 'jörg', 'zoë'])}{rng.choice(['', digits(2)])}@{rng.choice([f'mail{digits(1)}.example', word(), 'müller'])}.{rng.choice(['com', 'org', 'de'])}",
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": lambda: rng.choice([digits(16), " ".join(digits(4) for _ in range(4))]),
        "phone": lambda: f"+{rng.randrange(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}",
        "secret": lambda: "".join(rng.choice(rng.choice(["0123456789abcdef", "0123456789ABCDEF"])) for _ in range(rng.choice([32, 40, 64]))),
        "year": lambda: str(rng.randrange(1900, 2030)), "version": lambda: f"{rng.randrange(9)}.{rng.randrange(9)}",
        "count": lambda: str(rng.randrange(2000)), "code": lambda: f"{rng.choice('ABCX')}{digits(2)}",
    }
    rows = []
    for sentence in SENTENCES * times:
        text, spans = "", []
        for i, part in enumerate(re.split(r"\{(\w+)\}", sentence)):
            if i % 2:
                value = values[part]()
                if (kind := _KIND_OF.get(part, part)) in KINDS:
                    spans.append((kind, len(text), len(text) + len(value)))
                part = value
            text += part
        rows.append((text, spans))
    return rows


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find(docs: DataFrame, model: TaggerModel, keep: list[str]) -> DataFrame:
    """`keep`, the number of finds per patterned kind, and all spans in every whole text.

    A span is written kind:begin:end in characters, end exclusive, by kind and
    begin. The model adds finds of all kinds that no patterned find overlaps. Null and
    empty texts have no spans; every row is judged by itself.
    """
    kept = []  # features of words, for all batches of a task

    def measure(texts: list[str | None]) -> list[list]:
        texts = [t or "" for t in texts]
        if not kept:
            kept.append(known_features(model))
        rows = []
        for text, base, more in zip(texts, map(pattern_spans, texts), tagged_spans(texts, model, kept[0])):
            added = [s for s in more if is_valid(s[0], text[s[1]:s[2]]) and all(s[2] <= a or s[1] >= b for _, a, b in base)]
            kinds = [k for k, _, _ in base]
            rows.append((*(kinds.count(k) for k in PATTERN_KINDS), hashlib.sha256(written(base).encode()).hexdigest(), written(base + added)))
        return list(zip(*rows)) or [[]] * 6

    return map_texts(docs, "text", keep, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", measure)


def find_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: personal data in every document."""
    return find(read(spark, base_dir, "documents"), train(labelled_sentences()), ["doc_id"])
