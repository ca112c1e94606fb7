import random

import xxhash

from panelspark.llm import simhash_dedup as S
from panelspark.llm.components import components


def plain_fingerprint(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    pieces = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    """Smallest reachable node, by following links from each."""
    found = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            if (x := todo.pop()) not in found:
                found[x] = start
                todo += linked(x)
    return found


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_matches_a_plain_version():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 30, 300):
        text = " ".join(rng.choice(["Äh", "Bob", "c,", "dd"]) for _ in range(n))
        assert S.fingerprint(text) == signed(plain_fingerprint(text))
    assert S.fingerprint(None) == 0


def test_links_connect_what_brute_force_connects(spark):
    """Random fingerprints, with crowds that share a whole half and chains of single steps."""
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)}
    centre = rng.getrandbits(64)
    for _ in range(150):  # a crowd with the same upper half
        prints.add(centre ^ sum(1 << rng.randrange(32) for _ in range(rng.randrange(6))))
    for start in list(prints)[:40]:
        for _ in range(3):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(start)
    nodes = [signed(p & (1 << 64) - 1) for p in prints]
    table = spark.createDataFrame([(p,) for p in nodes], "print long")
    for bits in (0, 1, 2):
        near = lambda x: [y for y in nodes if y != x and ((x ^ y) & (1 << 64) - 1).bit_count() <= bits]
        want = groups_of(nodes, near)
        found = S.links(table, bits)
        assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= bits for r in found.collect())
        roots = {r["node"]: r["root"] for r in components(found).collect()}
        assert {x: roots.get(x, x) for x in nodes} == want


def test_components_match_brute_force(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)] + [(500, i) for i in range(501, 560)]
    partners = {}
    for a, b in pairs:
        partners.setdefault(a, []).append(b)
        partners.setdefault(b, []).append(a)
    want = groups_of(partners, lambda x: partners[x])
    table = spark.createDataFrame(pairs + pairs[:9] + [(7, None)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(table).collect()}
    assert got == {x: root for x, root in want.items() if x != root}
    assert components(table.limit(0)).count() == 0


def test_groups_and_filter(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(7, "Same text here now", "a"), (3, "same  TEXT here\nnow", "b"), (9, "another text with words", "c"), (11, None, "d"), (10, " ", "e"),
            (20, long, "f"), (21, long + " end", "g"), (9, "another text with words", "c"), (None, "same text here now", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {(r["doc_id"], r["component_id"]) for r in S.group_documents(docs).collect()}
    assert got == {(7, 3), (3, 3), (None, 3), (9, 9), (11, 10), (10, 10), (20, 20), (21, 20)}
    kept = S.keep_one(docs)
    assert kept.dtypes == docs.dtypes
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 9, 10, 20]
    assert S.group_documents(docs.limit(0)).count() == 0 and S.keep_one(docs.limit(0)).count() == 0


def test_every_group_keeps_one_row_when_ids_repeat(spark):
    """An id whose other text is a copy of an earlier document still stands for its own group."""
    rows = [(3, "one text of some words"), (5, "one text of some words"), (5, "quite another text than that"),
            (8, "quite another text than that"), (None, "a third text without any id"), (None, "a third text without any id")]
    kept = S.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [
        (3, "one text of some words"), (5, "quite another text than that"), (None, "a third text without any id")]
