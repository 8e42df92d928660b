"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from canopy.llm import hard_negatives


def expected(rows):
    """All anchors, positives and negatives by sorting every score."""
    kept = [(i, n, label, np.floor(np.array(v, float) * 256)) for i, (n, v, label) in enumerate(rows)
            if n is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for at, anchor, label, vector in kept:
        if anchor % 100:
            continue
        scores = [(-int(vector @ v), n, other == label) for i, n, other, v in kept if i != at and len(v) == len(vector)]
        for p, positive, _ in sorted(s for s in scores if s[2])[:5]:
            fits = sorted(s for s in scores if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p)[:10]
            found += [(anchor, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("clusters", [0, 12])
def test_equals_scoring_every_pair(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 500)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (1800, 11))
    if clusters:  # near copies around few centres, with many equal scores
        vectors = np.round(vectors[rng.integers(0, clusters, 1800)] * 8) / 8
    labels = rng.choice([0, 0, 0, 1, 2], 1800).tolist()
    rows = [(int(i), v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, labels))]
    rows += [(200, rows[200][1], 1), (None, [1.0] * 11, 1), (1900, None, 1), (2000, [float("nan")] * 11, 1), (2100, [None] * 11, 2),
             (2200, [1.0] * 11, None), (2300, [], 1), (2400, [0.5, 1.0], 1), (2500, [0.5, 1.0], 1), (2501, [0.25, 0.5], 2), (2600, [0.0] * 11, 0)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, label int, score double")
    found = hard_negatives.mine(table)
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert hard_negatives.mine(table.limit(0)).count() == 0


def test_bounds_leave_out_pairs_before_scoring(monkeypatch):
    """With flat vectors the coarse summaries decide nearly all pairs."""
    rng = np.random.default_rng(1)
    vectors = np.floor(np.repeat(rng.normal(0, 40, (900, 4)), 8, axis=1))

    def block(at):
        return hard_negatives.Block(at, at, at % 3, vectors[at], [hard_negatives.summarize(vectors[at], s) for s in hard_negatives.SEGMENTS])

    scored = []
    einsum = np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: scored.append(len(a)) or einsum(how, a, b))
    ends = np.full((4, 1), np.inf)
    anchor, _, row, score = hard_negatives.best_in_ranges(block(np.arange(900)), block(np.arange(4)), True, -ends, ends, 5)
    assert sum(scored) < 200
    for a in range(4):
        every = sorted((-float(vectors[a] @ vectors[i]), i) for i in range(900) if i != a and i % 3 == a % 3)[:5]
        assert [(-s, r) for s, r in zip(score[anchor == a], row[anchor == a])] == every
