"""Pooling, head application and head fitting against NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canopy.operators import heads as Hd
from canopy.operators import soft_heads as Sh
from canopy.operators import training as T
from canopy.operators import wide_heads as W
from canopy.plans import training as P
from canopy.plans.heads import map_values


def test_pool_and_apply(spark):
    fmap = [1.0, 1.0, 1.0, 1.0, 2.0, 2.0, 2.0, 2.0, 3.0, 3.0, 3.0, 3.0, 4.0, 4.0, 4.0, 4.0]
    maps = spark.createDataFrame(
        [(1, "a", "b", 2, 2, 2, [1.0, 2.0, 3.0, 4.0, 0.0, 0.0, 0.0, 8.0]),
         (2, "b", "b", 2, 2, 2, None), (3, "c", "b", 4, 2, 2, fmap[:15]),
         (4, "d", "b", 2, 2, 2, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0])],
        "fmap_id long, image_id string, backbone string, channels int, height int, width int, "
        "fmap array<float>")
    pooled = {r.fmap_id: r.features for r in Hd.pool_features(maps).collect()}
    assert pooled == {1: [2.5, 2.0], 2: None, 3: None, 4: None}
    head = spark.createDataFrame([(0, [1.0, 0.0], 0.0), (1, [1.0, -1.0], 0.5)],
                                 "class_id int, weights array<double>, bias double")
    got = Hd.apply_one_head(Hd.pool_features(maps), head).where("fmap_id = 1").first()
    assert got.logits == pytest.approx([2.5, 1.0])
    bad = spark.createDataFrame([(0, [1.0], 0.0), (2, [1.0], 0.0)],
                                "class_id int, weights array<double>, bias double")
    with pytest.raises(ValueError):
        Hd.apply_one_head(Hd.pool_features(maps), bad)


def _newton_optimum(x, y, reg, n_classes=5, iters=60):
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros((n_classes, d + 1))
    q = np.eye(n_classes)[y]
    pen = np.full((n_classes, d + 1), reg)
    pen[:, -1] = 0
    for _ in range(iters):
        z = xb @ theta.T
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        g = (p - q).T @ xb / n + pen * theta
        h = np.zeros((n_classes, d + 1, n_classes, d + 1))
        for a in range(n_classes):
            for b in range(n_classes):
                wab = p[:, a] * ((a == b) - p[:, b])
                h[a, :, b, :] = (xb * wab[:, None]).T @ xb / n
        h = h.reshape(n_classes * (d + 1), -1) + np.diag(pen.ravel() + 1e-9)
        theta -= np.linalg.solve(h, g.ravel()).reshape(theta.shape)
    return theta


def _objective(theta, x, y, reg):
    xb = np.hstack([x, np.ones((x.shape[0], 1))])
    z = xb @ theta.T
    m = z.max(1, keepdims=True)
    lse = (m + np.log(np.exp(z - m).sum(1, keepdims=True)))[:, 0]
    return float(np.mean(lse - z[np.arange(len(y)), y]) + reg / 2 * (theta[:, :-1] ** 2).sum())


def test_fit_head_reaches_the_optimum(spark, medium):
    rows = P.training_rows(spark, medium).collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    best = _objective(_newton_optimum(x, y, 1e-4), x, y, 1e-4)
    fit = sorted(P.fit_head(spark, medium).collect(), key=lambda r: r.class_id)
    theta = np.array([r.weights + [r.bias] for r in fit])
    assert _objective(theta, x, y, 1e-4) <= best + 1e-3
    assert fit[0].n_rows == len(rows)


def test_epoch_statistics_match_numpy(spark):
    rng = np.random.default_rng(1)
    n, d = 60, 3
    x = rng.normal(size=(n, d))
    y = rng.integers(0, 5, size=n)
    folds = np.arange(n) % 3
    rows = spark.createDataFrame(
        [(int(f), int(l), [float(v) for v in xi]) for f, l, xi in zip(folds, y, x)],
        "fold int, label int, features array<double>").repartition(4)
    theta = rng.normal(size=(3, 5, d + 1)) * 0.3
    stats = T.collect_statistics(T.epoch_statistics(rows, theta, "Label", "CE", 0.4), 3, 5, d + 1)
    xb = np.hstack([x, np.ones((n, 1))])
    for k in range(3):
        tr = folds != k
        z = xb[tr] @ theta[k].T
        logp = z - (z.max(1, keepdims=True)
                    + np.log(np.exp(z - z.max(1, keepdims=True)).sum(1, keepdims=True)))
        q = np.full((tr.sum(), 5), 0.1)
        q[np.arange(tr.sum()), y[tr]] = 0.6
        assert stats[k]["loss"][0] == pytest.approx(-(q * logp).sum())
        assert stats[k]["grad"] == pytest.approx(((np.exp(logp) - q).T @ xb[tr]).ravel())
        va = folds == k
        pred = (xb[va] @ theta[k].T).argmax(1)
        assert np.trace(stats[k]["conf"].reshape(5, 5)) == (pred == y[va]).sum()


@pytest.mark.parametrize("name", ["CE", "Label", "SCE", "BTLL"])
def test_training_losses_match_the_column_expressions(spark, name):
    from canopy.functions.losses import loss_by_name

    rng = np.random.default_rng(5)
    z, y = rng.normal(size=(12, 5)) * 3, rng.integers(0, 5, 12)
    loss, slope, weight = T.loss_and_slope(z, y, name, 0.4)
    rows = spark.createDataFrame([(i, [float(v) for v in r], int(c)) for i, (r, c) in enumerate(zip(z, y))],
                                 "i int, z array<double>, y int")
    expected = [r[0] for r in rows.orderBy("i").select(loss_by_name(name, "z", "y", 5)).collect()]
    assert loss == pytest.approx(expected, abs=1e-8)
    assert (weight > 0).all()
    for c in range(5):
        step = np.eye(5)[c] * 1e-5
        change = T.loss_and_slope(z + step, y, name, 0.4)[0] - T.loss_and_slope(z - step, y, name, 0.4)[0]
        assert slope[:, c] == pytest.approx(change / 2e-5, abs=1e-6)


def test_cross_validation_trains_with_robust_losses(spark, small, tmp_path):
    rows = P.cross_validate_heads(spark, small, out_dir=str(tmp_path / "cv"), epochs=4, first="SCE",
                                  second="BTLL", threshold=2).collect()
    loss = {(r.fold, r.epoch): r.train_loss for r in rows}
    assert {r.loss_name for r in rows} == {"SCE", "BTLL"}
    assert all(loss[f, 1] < loss[f, 0] and loss[f, 3] < loss[f, 2] for f in range(5))


def test_cross_validation_resumes(spark, small, tmp_path):
    out = str(tmp_path / "cv")
    part = P.cross_validate_heads(spark, small, out_dir=out, epochs=2).collect()
    assert sorted((r.fold, r.epoch) for r in part) == [(f, e) for f in range(5) for e in range(2)]
    full = P.cross_validate_heads(spark, small, out_dir=out, epochs=4)
    rows = full.collect()
    assert sorted((r.fold, r.epoch) for r in rows) == [(f, e) for f in range(5) for e in range(4)]
    fresh = P.cross_validate_heads(spark, small, out_dir=str(tmp_path / "cv2"), epochs=4)
    a = {(r.fold, r.epoch): r.val_f1 for r in rows}
    b = {(r.fold, r.epoch): r.val_f1 for r in fresh.collect()}
    assert a == pytest.approx(b)
    oof = spark.read.parquet(out + "/oof_after_epoch_3")
    assert oof.where(F.col("logits").isNull()).count() == 0


def test_conjugate_gradients_find_the_newton_step(spark):
    rng = np.random.default_rng(8)
    x, y, fold = rng.normal(size=(80, 3)), rng.integers(0, 5, 80), np.arange(80) % 2
    rows = spark.createDataFrame(
        [(int(f), int(c), [float(v) for v in r]) for f, c, r in zip(fold, y, x)],
        "fold int, label int, features array<double>").repartition(4)
    widen = W.stepped_features(2, 0.5)
    theta = rng.normal(size=(2, 5, 7)) * 0.3
    for name in ("Label", "BTLL"):
        stats = T.collect_statistics(T.epoch_statistics(rows, theta, name, None, 0.4, widen=widen), 2, 5, 7)
        whole = np.stack([T.newton_step(theta[f], stats[f], 0.05) for f in range(2)])
        found = theta + P._wide_newton_step(rows, theta, stats, name, 0.4, 0.05, 35, widen)
        assert np.allclose(whole, found, atol=1e-6)


def test_wide_heads_keep_improving_when_the_loss_changes(spark, small, tmp_path):
    rows = P.cross_validate_heads(spark, small, str(tmp_path / "wide"), epochs=4, threshold=2, steps=3, reg=0.01,
                                  features=map_values(spark, small), widen=W.stepped_features()).toPandas()
    loss = rows.pivot(index="epoch", columns="fold", values="train_loss")
    assert (loss.loc[1] < loss.loc[0]).all() and (loss.loc[3] <= loss.loc[2] * 1.05).all()
    assert (loss.loc[3] < np.log(5)).all()


def test_wide_heads_cross_validate_and_resume(spark, small, tmp_path):
    out = str(tmp_path / "wide")
    P.cross_validate_wide_heads(spark, small, out, epochs=1)
    rows = P.cross_validate_wide_heads(spark, small, out, epochs=3).toPandas()
    assert sorted(zip(rows.fold, rows.epoch)) == [(f, e) for f in range(5) for e in range(3)]
    first, last = (rows[rows.epoch == e].set_index("fold").train_loss for e in (0, 2))
    assert (last < first).all() and (first < np.log(5)).all()
    kept = spark.read.parquet(f"{out}/retained_after_epoch_2").toPandas()
    assert set(kept.fold) == set(range(5)) and all(len(t) == 5 * 1793 for t in kept.theta)
    logits = spark.read.parquet(f"{out}/oof_after_epoch_2").toPandas()
    for (fold, epoch), mine in logits.groupby(["fold", "epoch"]):
        right = [int(np.argmax(z)) == c for z, c in zip(mine.logits, mine.label)]
        assert np.mean(right) == rows[(rows.fold == fold) & (rows.epoch == epoch)].val_acc.item()


def _rows_by(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_head_passes_of_bounded_size_agree(spark, small, monkeypatch):
    from canopy.plans import heads as PH

    one = _rows_by(PH.score_with_retained_heads(spark, small), ["row_no"])
    ev1 = _rows_by(PH.evaluate_checkpoints(spark, small), ["run_id", "fold", "epoch"])
    monkeypatch.setattr(Hd, "MAX_BROADCAST_BYTES", 1500)
    monkeypatch.setattr(Hd, "MAX_BLOCK_LOGITS", 7)
    many = _rows_by(PH.score_with_retained_heads(spark, small), ["row_no"])
    ev2 = _rows_by(PH.evaluate_checkpoints(spark, small), ["run_id", "fold", "epoch"])
    assert one.keys() == many.keys() and ev1.keys() == ev2.keys()
    for k, r in one.items():
        assert r.class_id == many[k].class_id and r.n_heads == many[k].n_heads
        assert (r.prob is None) == (many[k].prob is None)
        if r.prob is not None:
            assert r.prob == pytest.approx(many[k].prob, abs=1e-12)
    for k, r in ev1.items():
        assert r.n_rows == ev2[k].n_rows
        assert r.accuracy == pytest.approx(ev2[k].accuracy)
        assert r.val_loss == pytest.approx(ev2[k].val_loss)


def test_out_of_fold_logits_reproduce_the_best_epoch(spark, medium, tmp_path):
    out = str(tmp_path / "cv")
    history = {(r.fold, r.epoch): r for r in
               P.cross_validate_heads(spark, medium, out_dir=out, epochs=6).collect()}
    oof = spark.read.parquet(out + "/oof_after_epoch_5").collect()
    by_fold = {}
    for r in oof:
        by_fold.setdefault(r.fold, []).append(r)
    assert by_fold
    for fold, rows in by_fold.items():
        epoch = rows[0].epoch
        labels = np.array([r.label for r in rows])
        preds = np.array([int(np.argmax(r.logits)) for r in rows])
        conf = np.zeros((5, 5))
        np.add.at(conf, (labels, preds), 1)
        h = history[(fold, epoch)]
        assert h.n_valid == len(rows)
        assert (preds == labels).mean() == h.val_acc
        assert T.macro_f1_from_confusion(conf) == h.val_f1


def test_wide_heads_sum_slopes_over_tasks(spark):
    rng = np.random.default_rng(3)
    x, y, fold = rng.random((90, 4)), rng.integers(0, 5, 90), np.arange(90) % 3
    rows = spark.createDataFrame(
        [(int(f), int(c), [float(v) for v in r]) for f, c, r in zip(fold, y, x)],
        "fold int, label int, features array<double>").repartition(5)
    widen = W.stepped_features(2, 0.5)
    wide = np.hstack([x, np.maximum(0, x - 0.5), np.ones((90, 1))])
    heads = [("CE", 0), ("SCE", 1), ("BTLL", 2)]
    theta = rng.normal(size=(3, 5, 9))
    n, loss, slope = W.loss_sums(rows, heads, theta, widen, 0.4)
    for h, (name, held_out) in enumerate(heads):
        train = fold != held_out
        each, pull, _ = T.loss_and_slope(wide[train] @ theta[h].T, y[train], name, 0.4)
        assert n[h] == train.sum() and np.isclose(loss[h], each.sum())
        assert np.allclose(slope[h], pull.T @ wide[train])


def test_losses_compared_on_held_out_images(spark, small, tmp_path):
    out = str(tmp_path / "losses")
    got = P.compare_training_losses(spark, small, out, losses=("CE", "BTLL"), epochs=8).collect()
    assert len(got) == 10
    held_out = spark.read.parquet(f"{out}/held_out").toPandas()
    for r in got:
        mine = held_out[(held_out.loss_name == r.loss_name) & (held_out.fold == r.fold)]
        assert len(mine) == r.n_valid and r.train_loss < {"CE": 1.6094, "BTLL": 0.5028}[r.loss_name]
        right = [int(np.argmax(z)) == c for z, c in zip(mine.logits, mine.label)]
        assert not right or np.isclose(np.mean(right), r.val_acc)


def test_heads_of_all_folds_score_test_lines(spark, small, tmp_path):
    out = str(tmp_path / "submit")
    lines = P.train_and_submit(spark, small, out).toPandas()
    assert sorted(lines.position) == list(range(len(lines)))
    heads = spark.read.parquet(f"{out}/heads").toPandas()
    assert sorted(zip(heads.fold, heads.class_id)) == [(f, c) for f in range(5) for c in range(5)]
    scored = lines[lines.prob.notna()]
    assert len(scored) and all(abs(sum(p) - 1) < 1e-9 for p in scored.prob)
    assert (scored.class_id == [int(np.argmax(p)) for p in scored.prob]).all()
    assert lines[lines.prob.isna()].class_name.isna().all()


def test_logits_held_at_once_are_few():
    blocks = Hd._head_blocks(np.arange(4000), 10_000, 5)
    assert np.concatenate(blocks).tolist() == list(range(4000))
    assert max(len(b) for b in blocks) * 10_000 * 5 * 8 <= 4_000_000


def test_widened_rows_come_in_small_blocks():
    features = pa.array([[float(i % 7)] * 256 for i in range(3000)], pa.list_(pa.float64()))
    blocks = list(T.feature_blocks(pa.RecordBatch.from_arrays([features], names=["features"]), W.stepped_features()))
    assert [at.start for at, _ in blocks[1:]] == [at.stop for at, _ in blocks[:-1]] and blocks[-1][0].stop == 3000
    assert {x.shape[1] for _, x in blocks} == {1793} and max(x.nbytes for _, x in blocks) <= 4_000_000
