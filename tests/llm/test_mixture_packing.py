"""Mixtures and packed sequences: targets, repeats, and an exact round trip."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from canopy.llm import jobs, mixture, packing


def targets(sizes):
    """Share by weight; cut at twice the size and share again until nothing is cut."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, cut = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in cut]
        level = (left - sum(cut.values())) / sum(weight[s] for s in free)
        more = {s: 2.0 * sizes[s] for s in free if level * weight[s] > 2 * sizes[s]}
        if not more:
            return cut | {s: level * weight[s] for s in free}
        cut |= more


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join("w" * (1 + i % 40)), ["a", "b", "é", None, "z"][i * i % 5]) for i in range(3000)]
    rows += [(None, None, "empty"), (4, "a b", "b"), (4, "a b", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, target int")
    found = mixture.mix(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = sorted((s, round(t, 6)) for s, t in zip(sizes.values(), [targets(sizes)[k] for k in sizes]))
    assert sorted({(r.source_size, round(r.target, 6)) for r in found}) == sorted(set(expected))
    taken = defaultdict(int)
    for r in found:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(words - target) <= 21 for (_, target), words in taken.items())
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixture.mix(docs).collect()), key=str)
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert mixture.mix(docs.limit(0)).count() == 0


def test_mix_takes_documents_in_pareto_order(spark):
    """The documents taken once more are those that a sorted list gives."""
    rng = np.random.default_rng(6)
    rows = [(i, " ".join("w" * int(rng.integers(0, 900))), "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    measured = mixture.sized(docs, "doc_id").collect()
    taken = {r.doc_id: r.taken for r in mixture.mix(docs).collect()}
    goal = targets({s: sum(r.size for r in measured if r.source == s) for s in "abc"})
    lengths = [[], []]
    for source in "abc":
        own = [r for r in measured if r.source == source]
        total = sum(r.size for r in own)
        copies = int(goal[source] / total + 1e-12)
        chance = goal[source] / total - copies
        if chance < 1e-9:
            continue
        rest, expected = chance * total, {r.doc_id: copies * r.size for r in own}
        for r in sorted(own, key=lambda r: r.draw / (1 - r.draw) / (r.size + 1) ** 0.5):
            rest -= r.size
            if rest + r.size / 2 < 0:
                break
            expected[r.doc_id] += r.size
        assert {i: taken[i] for i in expected} == expected
        for r in own:
            lengths[taken[r.doc_id] > copies * r.size].append(r.size)
    assert np.mean(lengths[1]) > 1.1 * np.mean(lengths[0])


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 17, rng.integers(1, 40))
        sequence, offset = packing.best_fit(lengths, 16)
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [(room, k) for k, room in enumerate(rooms) if room >= length]
            if not fits:
                rooms.append(16)
            rooms[min(fits)[1] if fits else -1] -= length
        assert len(rooms) == sequence.max() + 1
        used = {(s, o + k) for s, o, n in zip(sequence, offset, lengths) for k in range(n)}
        assert len(used) == lengths.sum() and max(o for _, o in used) < 16


def test_every_token_is_packed_once(spark, odd):
    path = jobs.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "Hello, world!", "don't I'LL we've", "<|endoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ İé é ½ 12 a\x1cb\xa0c", "word " * 9000, "\U0001F600!?"]
    texts += [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").limit(150).collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.pack(docs, path).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids == ids[at:at + r.length].tobytes()
            at += r.length
        assert at == len(ids)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert os.path.isfile(path) and packing.pack(docs.limit(0), path).count() == 0


def test_job_gives_checksums_of_the_packed_ids(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    packed = sorted((str(r.doc_id), r.start, zlib.crc32(r.ids)) for r in packing.pack(docs, jobs.tokenizer_file()).collect())
    assert packed == sorted((str(r.doc_id), r.start, r.ids_crc32) for r in jobs.pack_sequences(spark, odd).collect())


def test_windows_and_forgotten_words_change_no_ids(spark, odd, monkeypatch):
    """Packing in many small windows, with room for few words, keeps every id."""
    path = jobs.tokenizer_file()
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").limit(60).collect()]
    expected = [packing.WordTokenizer(path).ids(t) for t in texts]
    monkeypatch.setattr(packing, "WORD_BYTES", 20_000)
    small = packing.WordTokenizer(path)
    assert [small.ids(t) for t in texts] == expected
    assert len(small) + len(small._older) < 400
    window = packing._Window()
    window.add(pa.array(range(len(texts))), [i + b"\2\0\0\0" for i in expected])
    made, following = window.packed(7)
    assert {n for b in made for n in b.column("sequence_id").to_pylist()} == set(range(7, following))
