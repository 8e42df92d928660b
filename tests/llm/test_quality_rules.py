"""Quality measures against plain counting, and the limits' behaviour."""

import random
import re

import numpy as np

from canopy.llm.quality_rules import EQUAL_WEIGHT, OWN_TIMES, group_limits, judge, measure, sketch


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)),
            len(again), len(lines))


def test_measures():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a\x1cb\xa0c", "a b c d e a b c d e", "x " * 30, "#*$ %&|<>\n#*$ %&|<>\r\n"]
    texts += ["".join(rng.choices(["a ", "b ", "é ", "\n", "# ", "long "], k=rng.randint(1, 60))) for _ in range(300)]
    assert [measure(t) for t in texts] == [plain(t) for t in texts]


def test_limits_follow_the_group(spark):
    rng = random.Random(2)
    words = lambda n, end: " ".join("".join(rng.choices("abcdefgh", k=5)) + end for _ in range(n))
    rows = [(i, words(rng.randint(60, 90), "*" if i % 2 else ""), "xx" if i % 2 else None, "s") for i in range(600)]
    rows += [(1000, words(80, "***"), None, "s"), (1001, words(80, "*"), "xx", "new"), (1002, None, "xx", "s"), (1003, "too short", "yy", None),
             (1004, words(5, "") * 30, None, "s")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, kept int")
    found = {r.doc_id: r for r in judge(docs).collect()}
    assert len(found) == len(rows) and all(found[i].kept for i in range(600))
    assert not found[1000].kept and not found[1000].base_failed and found[1001].kept
    assert all(found[i].base_failed and not found[i].kept for i in (1002, 1003, 1004))
    assert judge(docs.limit(0)).count() == 0


def test_each_measure_alone_rejects(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))
    lines = lambda n: [words(8) for _ in range(n)]
    plain_rows = [(i, "\n".join(lines(rng.randint(3, 20)))) for i in range(400)]
    run = words(6)
    odd_rows = [(1000, "\n".join(line + "\nread more" for line in lines(12))),
                (1001, f"{words(30)} {run} {words(30)} {run} {words(10)}"),
                (1002, words(80).replace(" ", " ## ")),
                (1003, "\n".join([*lines(9), "read more", *lines(3), "read more"]))]
    docs = spark.createDataFrame([(*r, "xx", "s") for r in plain_rows + odd_rows], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in judge(docs).collect()}
    assert all(found[i].kept for i in range(400)) and found[1003].kept
    assert not any(found[i].base_failed or found[i].kept for i in (1000, 1001, 1002))
    assert (found[1000].n_repeat_words, found[1000].n_symbols) == (0, 0)
    assert (found[1001].n_dup_lines, found[1001].n_symbols) == (0, 0)
    assert (found[1002].n_dup_lines, found[1002].n_repeat_words) == (0, 0)


def test_limits_equal_exact_quantiles_and_grow_smoothly(spark):
    """Groups of 100 to 400 documents that repeat themselves more or less."""
    rng = np.random.default_rng(5)
    rows = []
    for source, (n, often) in {"a": (400, 0.05), "b": (199, 0.5), "c": (200, 0.5), "d": (100, 0.9)}.items():
        for _ in range(n):
            lines, said = int(rng.integers(5, 40)), int(rng.integers(50, 400))
            again = rng.random() < often
            rows.append(("xx", source, said, int(rng.integers(0, 20)), int(again) * int(rng.integers(1, 5)), int(again) * int(rng.integers(5, 40)), lines))
    table = spark.createDataFrame(rows, "lang string, source string, n_words long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    found = {r.source: r for r in group_limits(sketch(table)).collect()}

    def alone(own):
        symbols = np.array([(r[3] + 1) / (r[2] + 1) for r in own])
        middle, high = np.quantile(symbols, [0.5, 0.75], method="inverted_cdf")
        limits = [high * max(high / middle, 1.5) ** 6]
        for least, odds in ((0.23, [r[4] / (r[6] + 1 - r[4]) for r in own]), (0.11, [r[5] / (r[2] + 1 - r[5]) for r in own])):
            some = [o for o in odds if o]
            limits.append(least + OWN_TIMES * len(some) / len(own) * np.quantile(some, 0.5, method="inverted_cdf"))
        return np.array(limits)

    for source, r in found.items():
        own = [x for x in rows if x[1] == source]
        share = len(own) / (len(own) + EQUAL_WEIGHT)
        expected = alone(own) ** share * alone(rows) ** (1 - share)
        np.testing.assert_allclose([r.symbols, r.repeated_lines, r.repeated_words], expected, rtol=0.15)
    for measured in ("repeated_lines", "repeated_words"):
        a, b, c, d = (found[s][measured] for s in "abcd")
        assert a < min(b, c, d) and abs(b - c) < 0.2 * b
