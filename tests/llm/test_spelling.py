"""Spelling variants against comparing every two words."""

import random
from collections import Counter

import pytest

from canopy.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    rows, form = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        if near and -near[0][0] >= 10 * n:
            form[word] = near[0][1]
        rows[word] = (n, len(near))
    found = []
    for word, (n, n_near) in rows.items():
        root = word
        while root in form:
            root = form[root]
        found.append((word, form.get(word), root, n, n_near, counts.get(form.get(word))))
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 150])
def test_equals_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", block)
    rng = random.Random(3)
    # Invented words with invented slips, and many words that begin alike.
    words = ["".join(rng.choices("abé", k=rng.randint(6, 11))) for _ in range(60)] + [f"beginning{x}{y}" for x in "abcd" for y in "abcd"]
    words += ["a" * 7, "a" * 8, "a" * 10, "ß" * 9 + "x", "q" * 3000, "q" * 3001, "q" * 2998 + "zz"]
    counts = Counter()
    for word in words:
        counts[word] += rng.choice([1, 3, 30, 400])
        slip = rng.randrange(len(word))
        counts[word[:slip] + rng.choice(["", "b", "bb"]) + word[slip + 1:]] += rng.choice([1, 2, 4, 40])
    said = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(said)
    texts = [None, "", "7 - short Words", *(" ".join(said[i::300]) for i in range(300))]
    docs = spark.createDataFrame([(i, t if not t or i % 2 else t.replace("a", "A").replace(" ", "1"), "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, word string")
    kept = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == expected(kept)


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "..."), (3, "onlyonce")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
