"""Choices on held-out images, each against a plain version."""

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from canopy.operators import folds, soft_heads
from canopy.operators import tuning as T
from canopy.operators.ordering import greatest, running_totals
from canopy.plans import ensemble, manifests, training, tuning, validation


def softmax(z):
    e = np.exp(np.array(z) - np.max(z))
    return e / e.sum()


def usable(z):
    return z is not None and len(z) == 5 and all(v is not None and np.isfinite(v) for v in z)


def held_out(spark, data_dir, function):
    """Label and, per model, the averaged ``function`` of the logits of each image."""
    values = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/train_manifest.parquet").collect():
        label = (r.label or "").strip()
        if label in ("0", "1", "2", "3", "4", "0.0", "1.0", "2.0", "3.0", "4.0"):
            values[r.image_id].add(int(float(label)))
    views = {(r.image_id, r.model_id, r.fold, r.view): r.logits for r in spark.read.parquet(f"{data_dir}/member_val_logits.parquet").collect()}
    nested = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for (image, model, fold, _), logits in views.items():
        if usable(logits) and len(values.get(image, ())) == 1:
            nested[image][model][fold].append(function(logits))
    return {i: (min(values[i]), {m: np.mean([np.mean(v, axis=0) for v in f.values()], axis=0) for m, f in models.items()}) for i, models in nested.items()}


@pytest.mark.parametrize("place", ["small", "odd"])
def test_soft_labels(spark, request, place):
    data_dir = request.getfixturevalue(place)
    expected = held_out(spark, data_dir, softmax)
    rows = tuning.soft_labels(spark, data_dir).collect()
    assert {r.image_id for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        label, members = expected[r.image_id]
        p = np.mean(list(members.values()), axis=0)
        assert (r.label, r.n_models) == (label, len(members))
        np.testing.assert_allclose(r.p, p, atol=1e-12)
        np.testing.assert_allclose(r.target, 0.4 * p + 0.6 * np.eye(5)[label], atol=1e-12)


def test_member_weights_lose_no_more_than_any_others(spark, small):
    models = {r[0] for r in spark.read.parquet(f"{small}/member_val_logits.parquet").select("model_id").distinct().collect()}
    images_ = [(label, m) for label, m in held_out(spark, small, softmax).values() if m.keys() == models]
    p = np.array([[max(m[k][label], 1e-7) for k in sorted(models)] for label, m in images_])
    rows = sorted(tuning.ensemble_weights(spark, small).collect())
    w = np.array([r.weight for r in rows])

    def loss(w):
        return -np.log(p @ w).mean()

    assert abs(w.sum() - 1) < 1e-9 and w.min() >= 0 and rows[0].n_images == len(p)
    assert loss(w) == pytest.approx(rows[0].loss) and loss(np.full(4, 0.25)) == pytest.approx(rows[0].equal_loss)
    grid = [np.array(c) / 20 for c in itertools.product(range(21), repeat=4) if sum(c) == 20]
    assert rows[0].loss <= min(map(loss, grid)) + 1e-6


def test_weights_without_images(spark):
    found = T.member_weights(spark.createDataFrame([], "p array<double>"), 3)
    assert found[0].tolist() == [1 / 3] * 3 and found[1:] == (0, None, None)


def test_thresholds_equal_trying_every_cut(spark, small):
    models = spark.read.parquet(f"{small}/member_val_logits.parquet").select("model_id").distinct().count()
    images_ = [(label, np.mean(list(m.values()), axis=0)) for label, m in held_out(spark, small, lambda z: 1 / (1 + np.exp(-np.clip(z, -700, 700)))).values()
               if len(m) == models]
    labels, scores = np.array([i[0] for i in images_]), np.array([i[1] for i in images_])
    for r in tuning.decision_thresholds(spark, small).collect():
        own, s = labels == r.class_id, scores[:, r.class_id]

        def f1(t):
            return 2 * (own & (s >= t)).sum() / (own.sum() + (s >= t).sum())

        best = max((f1(t), t) for t in s)
        assert r.n_pos == own.sum() and (r.f1, r.threshold) == pytest.approx(best) and r.f1_half == pytest.approx(f1(0.5))


def test_thresholds_of_ties_and_missing_classes(spark):
    rows = [(0, [0.9, 0.1]), (1, [0.8, 0.1]), (0, [0.3, 0.1])]
    found = sorted(T.best_thresholds(spark.createDataFrame(rows, "label int, scores array<double>"), 3).collect())
    assert tuple(found[0]) == (0, 2, 0.3, 3, pytest.approx(0.8), pytest.approx(0.5))
    assert tuple(found[1]) == (1, 1, 0.1, 3, pytest.approx(0.5), 0.0)
    assert tuple(found[2]) == (2, 0, None, None, None, None)


def last_epochs(spark, data_dir):
    rows = validation.attach_labels(spark, data_dir).collect()
    last = defaultdict(int)
    for r in spark.read.parquet(f"{data_dir}/val_logits.parquet").select("run_id", "fold", "epoch").distinct().collect():
        last[r.run_id, r.fold] = max(last[r.run_id, r.fold], r.epoch)
    groups = defaultdict(list)
    for r in rows:
        if r.epoch == last[r.run_id, r.fold] and usable(r.logits):
            groups[r.run_id, r.fold].append((np.array(r.logits), r.label))
    return groups


def test_intervals_enclose_what_resampling_rows_gives(spark, small):
    groups = last_epochs(spark, small)
    rows = {(r.run_id, r.fold): r for r in tuning.metric_intervals(spark, small).collect()}
    assert rows.keys() == groups.keys()
    rng = np.random.default_rng(5)
    for key, found in sorted(rows.items())[:8]:
        right = np.array([np.argmax(z) == label for z, label in groups[key]])
        assert found.n_rows == len(right) and found.accuracy == pytest.approx(right.mean())
        times = rng.poisson(1, (4000, len(right)))
        drawn = (times @ right)[times.any(axis=1)] / times.sum(axis=1)[times.any(axis=1)]
        assert (drawn < found.accuracy_low - 1e-12).mean() <= 0.05 and (drawn <= found.accuracy_low + 1e-12).mean() >= 0.005
        assert (drawn > found.accuracy_high + 1e-12).mean() <= 0.05 and (drawn >= found.accuracy_high - 1e-12).mean() >= 0.005
        assert found.macro_f1_low <= found.macro_f1 <= found.macro_f1_high
    again = {(r.run_id, r.fold): r for r in tuning.metric_intervals(spark, small).collect()}
    assert again == rows


def test_temperatures_equal_a_fine_grid(spark, small):
    groups = last_epochs(spark, small)
    rows = {(r.run_id, r.fold): r for r in tuning.calibrate_confidence(spark, small).collect()}
    assert rows.keys() == groups.keys()
    for key, found in rows.items():
        z, labels = np.array([g[0] for g in groups[key]]), np.array([g[1] for g in groups[key]])

        def measured(t):
            a = (z - z.max(axis=1, keepdims=True)) / t
            p = np.exp(a) / np.exp(a).sum(axis=1, keepdims=True)
            loss = (np.log(np.exp(a).sum(axis=1)) - a[np.arange(len(a)), labels]).mean()
            bins = np.minimum((15 * p.max(axis=1)).astype(int), 14)
            right = z.argmax(axis=1) == labels
            return loss, sum(abs((right[bins == b] - p.max(axis=1)[bins == b]).sum()) for b in range(15)) / len(a)

        assert 0.05 - 1e-9 <= found.temperature <= 20 + 1e-9 and found.n_rows == len(z)
        assert (found.loss_before, found.error_before) == pytest.approx(measured(1.0))
        assert (found.loss_after, found.error_after) == pytest.approx(measured(found.temperature), abs=1e-9)
        assert found.loss_after <= min(measured(t)[0] for t in np.geomspace(0.05, 20, 400)) + 1e-4


def test_greatest_and_running_totals(spark):
    rng = np.random.default_rng(3)
    values = [None, *rng.choice([0.25, 0.5, 1e-9, -3.0, 1e9], 40), *rng.normal(size=300)]
    table = spark.createDataFrame([(i, None if v is None else float(v), i % 3) for i, v in enumerate(values)], "i long, v double, g int")
    falling = sorted((v for v in values if v is not None), reverse=True)
    for n in (1, 2, 30, 170, 340):
        assert greatest(table, "v", n, bins=7) == (falling[n - 1], sum(v > falling[n - 1] for v in falling))
    assert greatest(table, "v", 341) == (None, 340) and greatest(table, "v", 0) == (None, 0)
    totals = {r.i: r.v for r in running_totals(table.na.fill(0.0), ["i"], ["g"], ["v"]).collect()}
    for i in (0, 100, 340):
        assert totals[i] == pytest.approx(sum(v or 0 for j, v in enumerate(values) if j <= i and j % 3 == i % 3))


def test_flags_with_ties_nulls_and_nan(spark):
    scores = [0.2, 0.9, 0.5, 0.5, float("nan"), None, 0.5]
    table = spark.createDataFrame([(i, None if s is None else [s]) for i, s in enumerate(scores, 1)], "row_no long, scores array<double>")
    ranked = [2, 3, 4, 7, 1, 5, 6]
    for n in range(9):
        flags = {r.row_no: r.flag for r in ensemble.X.flag_top_n(table, n).collect()}
        assert flags == {row: int(row in ranked[:n]) for row in range(1, 8)}, n


def test_copies_share_a_fold_and_classes_are_balanced(spark, small, odd):
    for data_dir in (small, odd):
        paths = {}
        for r in spark.read.parquet(f"{data_dir}/image_files.parquet").select("path", "content").collect():
            paths[r.path] = bytes(r.content)
        rows = manifests.grouped_folds(spark, data_dir).collect()
        assert len(rows) == manifests.M.valid_rows(spark.read.parquet(f"{data_dir}/train_manifest.parquet")).count()
        groups = defaultdict(list)
        for r in rows:
            path = r.image_id if r.image_id is None or r.image_id.startswith("/") else f"/data/train_images/{r.image_id}"
            groups[r.row_no if path is None else paths.get(path, path)].append(r)
        for own in groups.values():
            assert {(r.group_id, r.fold) for r in own} == {(min(r.row_no for r in own), own[0].fold)}
        for c in range(5):
            lines = [sum(r.label == c and r.fold == f for r in rows) for f in range(5)]
            most = max(sum(r.label == c for r in own) for own in groups.values())
            mixed = sum(r.label == c for own in groups.values() if len({r.label for r in own}) > 1 for r in own)
            assert max(lines) - min(lines) <= max(most, mixed)


def test_dealing_levels_groups_of_any_size():
    rng = np.random.default_rng(8)
    for _ in range(300):
        patterns = {}
        for _ in range(rng.integers(1, 9)):
            pattern = [0, 0, 0]
            for label in rng.choice(3, rng.choice([1, 1, 2]), replace=False):
                pattern[label] = int(rng.integers(1, 9))
            patterns[tuple(pattern)] = int(rng.integers(1, 40))
        dealt = folds.deal_groups(list(patterns.items()), 5)
        lines = np.zeros((5, 3))
        for pattern, ends in dealt.items():
            assert ends[-1] == patterns[pattern]
            lines += np.diff([0, *ends])[:, None] * np.array(pattern)
        for c in range(3):
            most = max(p[c] for p in patterns)
            mixed = sum(p[c] * n for p, n in patterns.items() if np.count_nonzero(p) > 1)
            assert np.ptp(lines[:, c]) <= max(most, mixed)


def test_soft_slope_is_the_slope_of_the_loss():
    rng = np.random.default_rng(1)
    z, target = rng.normal(size=(40, 5)), rng.dirichlet(np.ones(5), 40)
    target[0] = np.eye(5)[2]
    slope = soft_heads.soft_slope(soft_heads.softmax(z), target)
    for c in range(5):
        step = 1e-6 * np.eye(5)[c]
        change = (soft_heads.soft_loss(soft_heads.softmax(z + step), target) - soft_heads.soft_loss(soft_heads.softmax(z - step), target)) / 2e-6
        np.testing.assert_allclose(slope[:, c], change, atol=1e-6)


def test_soft_label_training_resumes_and_its_logits_give_its_metrics(spark, small, tmp_path):
    whole = training.train_on_soft_labels(spark, small, str(tmp_path / "whole"), epochs=4)
    stopped = str(tmp_path / "stopped")
    training.train_on_soft_labels(spark, small, stopped, epochs=2)
    resumed = training.train_on_soft_labels(spark, small, stopped, epochs=4)
    rows, again = sorted(whole.collect()), sorted(resumed.collect())
    assert [tuple(r) for r in again] == [pytest.approx(tuple(r), rel=1e-6) for r in rows]
    start = float(soft_heads.soft_loss(np.full(5, 0.2), 0.6 * np.eye(5)[0] + 0.08))
    assert len(rows) == 20 and all(r.train_loss < start for r in rows if r.epoch == 3)
    metrics = {(r.fold, r.epoch): r for r in rows}
    kept = os.path.join(stopped, "oof_after_epoch_3")
    for r in validation.E.accuracy_and_f1(spark.read.parquet(kept).withColumn("prediction", validation.A.argmax("logits")), ["fold", "epoch"]).collect():
        assert (r.accuracy, r.macro_f1) == pytest.approx((metrics[r.fold, r.epoch].val_acc, metrics[r.fold, r.epoch].val_f1))
