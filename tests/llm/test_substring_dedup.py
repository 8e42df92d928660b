"""Repeated passages, against counting every string of 200 bytes."""

import hashlib
import random
from collections import Counter

import numpy as np

from canopy.llm import jobs, substring_dedup
from canopy.llm.substring_dedup import SPAN, remove_repeats


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + SPAN] for d in data for i in range(len(d) - SPAN + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - SPAN + 1):
            if seen[d[i:i + SPAN]] > 1:
                gone[i:i + SPAN] = b"\1" * SPAN
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def summary(row):
    """Counts and checksum of a result, after applying its spans to the text."""
    text, at, left = (row.row.text or "").encode(), 0, []
    for start, end in row.removed:
        assert at <= start < end
        left.append(text[at:start])
        at = end
    assert row.kept == b"".join([*left, text[at:]])
    return len(text), len(text) - len(row.kept), len(row.removed), hashlib.sha256(row.kept).hexdigest()


def made_texts(seed):
    """Made up for the test: random letters with shared passages of many lengths."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choices("abcdeé ", k=n))
    shared = [letters(n) for n in (150, 198, 201, 230, 260, 300, 420, 900)]
    texts = [None, "", "short", "a" * 500, "a" * 199, "\0" * 450, letters(300)]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(shared)
            start = rng.randint(0, len(passage) // 3)
            parts += [letters(rng.choice((0, 1, 30, 250))), passage[start:len(passage) - rng.randint(0, len(passage) // 3)]]
        texts.append("".join(parts))
    return texts + texts[7:10]


def test_matches_counting_every_string(spark):
    for seed in (1, 2):
        texts = made_texts(seed)
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, marks string")
        found = {r.row.doc_id: summary(r) for r in remove_repeats(docs).collect()}
        assert [found[i] for i in range(len(texts))] == expected(texts)


def test_repeated_rows_and_no_rows(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(None, text), (None, text), (3, "b" * 10)], "doc_id long, text string")
    rows = sorted(summary(r)[:3] for r in remove_repeats(docs).collect())
    assert rows == [(10, 0, 0), (len(text), len(text), 1), (len(text), len(text), 1)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_a_stretch_that_repeats_itself_is_no_repeat(spark):
    """Made up for the test: phrases and rules between passages found only once."""
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    texts = [letters(400) + middle + letters(400) for middle in ("over and over ", "-" * 102, "-" * 150, "-" * 199, "=" * 260, "ab" * 75)]
    texts.append(letters(400) + "say it again, " * 20 + letters(400))
    texts.append(letters(400) + "a phrase of thirty-one letters " * 5 + letters(400))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: summary(r) for r in remove_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)
    assert found[3][1] == 0 and found[7][1] == 0


def test_a_common_short_passage_is_not_compared_in_one_place(spark, monkeypatch):
    """Made up for the test: a passage too short to go, and a longer one, in many surroundings."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    short, longer = letters(150), letters(230)
    texts = [letters(150) + (longer if i % 3 == 0 else short) + letters(150) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(substring_dedup, "MOST_TOGETHER", 20)
    largest = []
    partition = type(docs).repartition

    def watched(self, *by):
        if by == ("probe",):
            largest.append(self.groupBy("probe").count().agg({"count": "max"}).first()[0])
        return partition(self, *by)

    monkeypatch.setattr(type(docs), "repartition", watched)
    found = {r.row.doc_id: summary(r) for r in remove_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)
    assert len(largest) == 1 and largest[0] <= 20


def test_large_buckets_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_TOGETHER", 3)
    texts = made_texts(3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.row.doc_id: summary(r) for r in remove_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_job_sums_up_what_is_left(spark, tmp_path):
    texts = made_texts(4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.remove_repeated_passages(spark, str(tmp_path))
    assert result.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint"), ("kept_sha256", "string")]
    assert [tuple(r)[1:] for r in sorted(result.collect())] == expected(texts)


def test_sorted_buckets_tell_strings_apart():
    """Rows that differ in a byte here and there, against comparing the strings."""
    rng = np.random.default_rng(7)
    data = np.tile(rng.integers(0, 3, 300, np.uint8), (40, 1))
    data[np.arange(30), rng.integers(0, 300, 30)] += 1
    data[35:] = 9
    strings = [[row[i:i + SPAN].tobytes() for i in range(101)] for row in data]
    buckets = substring_dedup.sorted_buckets(data)
    pairs = {(b, s) for row, texts in zip(buckets.tolist(), strings) for b, s in zip(row, texts)}
    assert len(pairs) == len({b for b, _ in pairs}) == len({s for _, s in pairs})
