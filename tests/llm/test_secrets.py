"""Secret scans against plain searches. All credentials are made up for the test."""

import random
import re

from canopy.llm.secrets import BASE_RULES, RULES, TrigramIndex, find_secrets, remove_secrets, scan_secrets, trigram_query, trigrams

KEY = "AKIA" + "Q7" * 8
TEXTS = [None, "", "no secrets", f"Password = '{'k' * 9}' {KEY}", "token:abc", "API_KEY=abcdef" + "01" * 14, "é" * 40 + f" {KEY}x",
         "secret: \n abcdefgh", "paſſword=abcdefg toKen=abcdefg", "f" * 23, "f" * 24, "secret=abc=defgh", "ghp_" + "a1" * 20,
         "-----BEGIN RSA PRIVATE KEY-----"]


def plain(text):
    text = text or ""
    assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_index_loses_no_match():
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices(["token", "=", "AKIA", "secret", ":", " ", "abcdef", "B7", "0f0f0f0f", "\n"], k=30)) for _ in range(500)]
    assert find_secrets(texts, BASE_RULES) == [plain(t) for t in texts]


def test_queries_and_postings():
    assert trigram_query("AKIA[A-Z0-9]+") == ("and", "aki", "kia")
    assert trigram_query("[0-9a-f]{24,}") is True and trigram_query("(abc|x+)y") is True
    assert trigram_query("(?:abcd)+|xyz") == ("or", ("and", "abc", "bcd"), "xyz")
    query = trigram_query("abcd|xyz")
    index = TrigramIndex(["ABCD", None, "xy z", "abc", "wxyz"], trigrams(query))
    assert index.candidates(query).tolist() == [0, 4]


def test_scan_and_removal(spark):
    docs = spark.createDataFrame([(i, t, 3, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_chars int, spans string")
    rows = {r.row.doc_id: r for r in scan_secrets(docs, ["doc_id", "spans"]).collect()}
    assert rows[3].n_assign == 1 and rows[3].n_access == 1 and rows[3].row.spans == "other" and rows[0].spans == ""
    assert rows[12].spans.startswith("github:0") and rows[13].spans.startswith("private_key:0")
    clean = remove_secrets(docs)
    assert clean.columns == docs.columns
    after = {r.doc_id: r for r in clean.collect()}
    assert after[0].text is None and after[2].text == "no secrets" and KEY not in after[3].text
    assert not any(find_secrets([r.text for r in after.values()], RULES)) and after[3].n_chars == len(after[3].text)
    assert scan_secrets(docs.limit(0), ["doc_id"]).count() == 0
