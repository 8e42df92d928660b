"""Fingerprints and their groups, against comparing all pairs."""

import random

from xxhash import xxh64_intdigest

from canopy.llm.components import connected_components
from canopy.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_pairs


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
    runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for text in (None, "", " \n", "One", "One TWO\tthree", "É a\x1cb c\xa0d e f", "a b c d " * 50, "x y z w v u t s r"):
        assert fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_pairs_match_comparing_all(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1}
    for p in list(prints):
        for _ in range(4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    rows = [signed(p) for p in prints]
    expected = {(a, b) for a in rows for b in rows if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    found = [(r.a, r.b) for r in near_pairs(spark.createDataFrame([(r,) for r in rows], "fingerprint long")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 101), (103, 102), (100, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 102, 103: 102}


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(7, text), (3, text.upper()), (9, text + " end"), (5, None), (6, ""), (None, "alone here"), (None, None), (8, "something else")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert {(7, 3), (3, 3), (9, 3), (5, 5), (6, 5), (None, None), (None, 5), (8, 8)} == found
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [0, 0, 3, 5, 8]
    assert near_duplicates(docs.limit(0)).count() == 0
