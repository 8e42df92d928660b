"""Fitting and cross-validating a linear head on pooled backbone features."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.functions import losses as L
from canopy.operators import evaluation as E
from canopy.operators import soft_heads as Sh
from canopy.operators import training as T
from canopy.operators import wide_heads as Wh
from canopy.operators.ensemble import name_classes
from canopy.operators.heads import image_features, mean_head_probabilities
from canopy.operators.manifests import image_labels, resolve_test_manifest, valid_rows
from canopy.plans.ensemble import write_submission
from canopy.plans.heads import labelled_fold_rows, map_values, pool_features, test_line_features
from canopy.plans.tuning import soft_labels
from canopy.session import new_work_dir
from canopy.sources import sinks
from canopy.sources.tables import load

N_CLASSES = 5


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled image with non-null pooled features (smallest fmap_id)."""
    labels = image_labels(valid_rows(load(spark, data_dir, "train_manifest")))
    feats = image_features(pool_features(spark, data_dir))
    return labels.join(feats, "image_id").select("image_id", "label", "features")


def fit_weights(rows: DataFrame, reg: float = 1e-4, max_iter: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Minimise mean cross-entropy + (reg/2)|W|^2 over linear heads on
    ``label, features`` with MLlib's multinomial logistic regression (L-BFGS
    over distributed gradient sums; features unscaled, bias unpenalised).
    It is an error not to converge."""
    classes = {"ml_attr": {"type": "nominal", "name": "y", "num_vals": N_CLASSES}}
    train = rows.select(array_to_vector("features").alias("x"),
                        F.col("label").cast("double").alias("y", metadata=classes))
    model = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial",
                               regParam=reg, elasticNetParam=0.0, standardization=False,
                               maxIter=max_iter, tol=1e-7).fit(train)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the head did not converge in {max_iter} iterations")
    return model.coefficientMatrix.toArray(), model.interceptVector.toArray()


def fit_head(spark: SparkSession, data_dir: str, reg: float = 1e-4,
             max_iter: int = 1000) -> DataFrame:
    """One linear head on all labelled images, with its training loss and
    accuracy. Returns a row for each class, also for those that no label has."""
    rows = training_rows(spark, data_dir).persist()
    w, b = fit_weights(rows, reg, max_iter)
    n_classes = w.shape[0]
    z = F.array(*[
        F.aggregate(F.zip_with(F.col("features"), F.array(*[F.lit(float(v)) for v in w[c]]),
                               lambda a, v: a * v), F.lit(0.0), lambda s, v: s + v)
        + F.lit(float(b[c])) for c in range(n_classes)])
    summary = rows.select("label", z.alias("z")).agg(
        F.avg(L.cross_entropy("z", "label")).alias("train_loss"),
        F.avg((A.argmax("z") == F.col("label")).cast("double")).alias("train_accuracy"),
        F.count(F.lit(1)).alias("n_rows")).first()
    rows.unpersist()
    return spark.createDataFrame(
        [(c, [float(v) for v in w[c]], float(b[c]), summary["train_loss"],
          summary["train_accuracy"], summary["n_rows"]) for c in range(n_classes)],
        "class_id int, weights array<double>, bias double, train_loss double, "
        "train_accuracy double, n_rows bigint")


def _epoch_records(fold_stats: dict, epoch: int, loss_name: str, train: dict,
                   theta: np.ndarray) -> list[tuple]:
    """One record per fold for a finished epoch: the head after it, its
    training loss and its held-out metrics."""
    rows = []
    for k, s in fold_stats.items():
        vn = s["vn"][0]
        conf = s["conf"].reshape(N_CLASSES, N_CLASSES)
        rows.append((k, epoch, loss_name, float(s["tloss"][0] / s["tn"][0]),
                     float(s["vloss"][0] / vn) if vn else None,
                     float(np.trace(conf) / vn) if vn else None,
                     T.macro_f1_from_confusion(conf), int(train[k]["n_train"]), int(vn),
                     [float(v) for v in theta[k].ravel()]))
    return rows


HISTORY_COLUMNS = ("fold", "epoch", "loss_name", "train_loss", "val_loss", "val_acc", "val_f1",
                   "n_train", "n_valid")
EPOCH_SCHEMA = ("fold int, epoch int, loss_name string, train_loss double, val_loss double, "
                "val_acc double, val_f1 double, n_train bigint, n_valid bigint, "
                "theta array<double>")


def cross_validate_heads(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         epochs: int = 10, k: int = 5, first: str = "CE", second: str = "Label",
                         threshold: int = 5, eps: float = 0.4, reg: float = 1e-4,
                         keep: int = 3, features: DataFrame | None = None, widen: Callable | None = None,
                         steps: int = 8) -> DataFrame:
    """Train a fresh head per fold for ``epochs`` epochs and evaluate it on
    its held-out fold after every epoch.

    Heads take an image's pooled features, or those of the table ``features``,
    each row widened by ``widen``. Every epoch is one Newton step; wide heads
    find it by ``steps`` conjugate gradients, one scan each, and try several
    lengths of it in another.

    Writes, under ``out_dir``: the fold rows used (``rows``); one record per
    fold and finished epoch (``epochs``: history and the head after the
    epoch, appended as each epoch completes, so a stopped run resumes from
    its last completed epoch); the heads of the last ``keep`` improving
    epochs per fold (``retained_after_epoch_<e>``); and out-of-fold logits of each fold's
    best epoch (``oof_after_epoch_<e>``). Returns the history.
    """
    if epochs < 1:
        raise ValueError("train for at least one epoch")
    out_dir = out_dir or new_work_dir(spark, "cross_validate_heads")
    rows = sinks.write_once(labelled_fold_rows(spark, data_dir, k=k, features=features), os.path.join(out_dir, "rows"))
    example = np.array([rows.select("features").first()["features"]])
    width = (example if widen is None else widen(example)).shape[1] + 1
    narrow = (N_CLASSES * width) ** 2 <= T.MAX_CURVATURE
    epochs_path = os.path.join(out_dir, "epochs")

    theta = np.zeros((k, N_CLASSES, width))
    start = 0
    if sinks.table_exists(spark, epochs_path):
        done = spark.read.schema(EPOCH_SCHEMA).parquet(epochs_path)
        last = done.agg(F.max("epoch")).first()[0]
        for r in done.where(F.col("epoch") == last).collect():
            theta[r["fold"]] = np.array(r["theta"]).reshape(N_CLASSES, width)
        start = last + 1

    def name(e):
        return first if e < threshold else second

    pending = None
    for scan in range(start, epochs + 1):
        train_loss = name(scan) if scan < epochs else None
        valid_loss = name(scan - 1) if pending is not None else None
        if train_loss is None and valid_loss is None:
            break
        stats = T.collect_statistics(
            T.epoch_statistics(rows, theta, train_loss, valid_loss, eps, curvature=narrow, widen=widen),
            k, N_CLASSES, width)
        if pending is not None:
            # The epoch before this scan is now complete: one small append.
            spark.createDataFrame(_epoch_records(stats, scan - 1, valid_loss, pending, theta),
                                  EPOCH_SCHEMA).coalesce(1) \
                .write.mode("append").partitionBy("epoch").parquet(epochs_path)
        if train_loss is None:
            break
        pending = {f: {"n_train": int(stats[f]["n"][0])} for f in range(k)}
        if narrow:
            theta = np.stack([T.newton_step(theta[f], stats[f], reg) for f in range(k)])
        else:
            move = _wide_newton_step(rows, theta, stats, train_loss, eps, reg, steps, widen)
            theta = _best_length(rows, theta, move, train_loss, eps, reg, widen)

    history = spark.read.schema(EPOCH_SCHEMA).parquet(epochs_path)
    _write_retained(spark, history, rows, out_dir, width, keep, lambda rows, theta: T.head_logits(rows, theta, widen))
    return history.select(*HISTORY_COLUMNS)


def _wide_newton_step(rows: DataFrame, theta: np.ndarray, stats: dict, loss_name: str, eps: float, reg: float,
                      steps: int, widen: Callable | None) -> np.ndarray:
    """How :func:`canopy.operators.training.newton_step` would move each fold's head, by conjugate gradients."""
    n = np.array([max(stats[f]["n"][0], 1.0) for f in range(len(theta))])[:, None, None]
    penalty = T.penalties(theta, reg)
    slope = np.stack([stats[f]["grad"].reshape(theta[f].shape) for f in range(len(theta))]) / n + penalty * theta

    def weight(z: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.stack([T.loss_and_slope(z[:, f], labels, loss_name, eps)[2] for f in range(z.shape[1])], axis=1)

    def bend(way: np.ndarray) -> np.ndarray:
        return Sh.curvature(rows, theta, way, widen, "label", weight) / n + (penalty + T.DAMPING) * way

    return np.stack([T.bounded(move) for move in Sh.newton_direction(slope, bend, steps)])


def _best_length(rows: DataFrame, theta: np.ndarray, move: np.ndarray, loss_name: str, eps: float, reg: float,
                 widen: Callable | None) -> np.ndarray:
    """Heads moved by the tried length that leaves each fold the least training loss.
    A full step can overshoot where the loss changes under heads that are already sure."""
    tried = theta + np.array(Sh.LENGTHS)[:, None, None, None] * move
    heads = [(loss_name, f) for _ in Sh.LENGTHS for f in range(len(theta))]
    n, loss, _ = Wh.loss_sums(rows, heads, tried.reshape(-1, *theta.shape[1:]), widen, eps)
    loss = (loss / np.maximum(n, 1)).reshape(tried.shape[:2])
    loss = loss + (T.penalties(tried, reg) / 2 * tried ** 2).sum(axis=(2, 3))
    return tried[loss.argmin(axis=0), np.arange(len(theta))]


def cross_validate_wide_heads(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 10,
                              reg: float = 0.01) -> DataFrame:
    """:func:`cross_validate_heads` on 1,792 features, as wide as a backbone's
    last layer: the 256 values of an image's map at seven thresholds."""
    return cross_validate_heads(spark, data_dir, out_dir, epochs, reg=reg, features=map_values(spark, data_dir),
                                widen=Wh.stepped_features())


def _write_retained(spark: SparkSession, history: DataFrame, rows: DataFrame, out_dir: str,
                    width: int, keep: int, score: Callable[[DataFrame, np.ndarray], DataFrame]) -> None:
    """Keep the heads of the last ``keep`` improving epochs per fold and the
    out-of-fold logits of each fold's best (latest improving) epoch, in
    folders named for the last trained epoch (a longer resumed run writes
    its own)."""
    from canopy.operators.history import improving_epochs, retained_checkpoints

    hist = history.withColumn("run_id", F.lit("cv"))
    retained = retained_checkpoints(improving_epochs(hist), keep).drop("run_id")
    kept = history.select("fold", "epoch", "theta", "train_loss", "n_train") \
        .join(retained.select("fold", "epoch", "keep_rank", "is_best"), ["fold", "epoch"])
    last = history.agg(F.max("epoch")).first()[0]
    retained_path = os.path.join(out_dir, f"retained_after_epoch_{last}")
    if sinks.table_exists(spark, retained_path):
        return
    sinks.write_new(kept, retained_path, ["fold"])
    best = {r["fold"]: np.array(r["theta"]).reshape(N_CLASSES, width)
            for r in kept.where(F.col("is_best")).collect()}
    if not best:
        return
    n_folds = max(best) + 1
    theta = np.zeros((n_folds, N_CLASSES, width))
    for f, t in best.items():
        theta[f] = t
    rows = rows.where(F.col("fold").isin(list(best)))
    epochs = spark.createDataFrame(
        [(f, int(e)) for f, e in
         ((r["fold"], r["epoch"]) for r in retained.where(F.col("is_best")).collect())],
        "fold int, epoch int")
    oof = score(rows, theta).join(F.broadcast(epochs), "fold")
    sinks.write_new(oof.select("row_no", "image_id", "fold", "epoch", "label", "logits"),
                    os.path.join(out_dir, f"oof_after_epoch_{last}"))


def _head_table(spark: SparkSession, heads: list[tuple], weights: np.ndarray, key: str) -> DataFrame:
    """One row per head and class; each of ``heads`` holds the values of ``key``."""
    return spark.createDataFrame(
        [(*head, c, [float(v) for v in row[:-1]], float(row[-1]))
         for head, rows in zip(heads, weights) for c, row in enumerate(rows)],
        f"{key}, class_id int, weights array<double>, bias double")


def train_and_submit(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5,
                     reg: float = 1e-4) -> DataFrame:
    """Fit one head per fold on the other folds' images, average their
    probabilities on every test line, and write the submission.

    Writes, under ``out_dir``, the training rows, the ``heads``, the ``named``
    lines that are returned, and the submission, or the report of the lines
    that have no class name."""
    out_dir = out_dir or new_work_dir(spark, "train_and_submit")
    rows = sinks.write_new(labelled_fold_rows(spark, data_dir, k=k), os.path.join(out_dir, "rows")).persist()
    fitted = [fit_weights(rows.where(F.col("fold") != f), reg) for f in range(k)]
    rows.unpersist()
    w, b = (np.stack(part) for part in zip(*fitted))
    sinks.write_new(_head_table(spark, [(f,) for f in range(k)], np.dstack([w, b]), "fold int"),
                    os.path.join(out_dir, "heads"))
    scored = mean_head_probabilities(test_line_features(spark, data_dir), w, b) \
        .select("row_no", "prob", A.guarded_argmax("prob").alias("class_id"))
    lines = resolve_test_manifest(load(spark, data_dir, "test_manifest")).select("row_no", "position")
    named = name_classes(lines.join(scored, "row_no"), load(spark, data_dir, "class_names")) \
        .select("row_no", "position", "prob", "class_id", "class_name")
    named = sinks.write_new(named, os.path.join(out_dir, "named"))
    write_submission(named, out_dir)
    return named


def compare_training_losses(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5,
                            losses: tuple[str, ...] = ("CE", "Label", "SCE", "BTLL"),
                            epochs: int = 60) -> DataFrame:
    """Cross-validate a head on 1,792 features under each loss.

    All heads train together, one scan of the rows per epoch. The features are
    the 256 values of an image's map at seven thresholds. Writes, under
    ``out_dir``, the ``rows``, the ``heads`` and the ``held_out`` logits, from
    which accuracy and macro-F1 are computed."""
    out_dir = out_dir or new_work_dir(spark, "compare_training_losses")
    rows = labelled_fold_rows(spark, data_dir, k=k, features=map_values(spark, data_dir))
    rows = sinks.write_new(rows, os.path.join(out_dir, "rows"))
    heads = [(name, fold) for name in losses for fold in range(k)]
    widen = Wh.stepped_features()
    theta, n_train, train_loss = Wh.train_heads(rows, heads, 1792, widen, epochs)
    key = "loss_name string, fold int"
    sinks.write_new(_head_table(spark, heads, theta, key), os.path.join(out_dir, "heads"))
    held_out = sinks.write_new(Wh.held_out_logits(rows, heads, theta, widen), os.path.join(out_dir, "held_out"))
    metrics = E.accuracy_and_f1(held_out.withColumn("prediction", A.argmax("logits")), ["loss_name", "fold"])
    trained = spark.createDataFrame(
        [(*head, int(n), float(loss) if n else None) for head, n, loss in zip(heads, n_train, train_loss)],
        f"{key}, n_train long, train_loss double")
    return trained.join(metrics, ["loss_name", "fold"], "left").select(
        "loss_name", "fold", "n_train", F.coalesce("n_images", F.lit(0)).alias("n_valid"), "train_loss",
        F.col("accuracy").alias("val_acc"), F.col("macro_f1").alias("val_f1"))


SOFT_COLUMNS = tuple(c for c in HISTORY_COLUMNS if c != "loss_name")
SOFT_SCHEMA = EPOCH_SCHEMA.replace("loss_name string, ", "")


def train_on_soft_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5, epochs: int = 10,
                         reg: float = 0.01, steps: int = 4, keep: int = 3) -> DataFrame:
    """Train a head per fold on 1,792 features and on what the ensemble predicts
    for each image, mixed with its label.

    Each epoch is a Newton step of ``steps`` conjugate gradients. Writes, under
    ``out_dir``: the ``rows`` used; one record per fold and finished epoch
    (``epochs``: history and head), from which a stopped run goes on; the heads
    of the last ``keep`` improving epochs per fold (``retained_after_epoch_<e>``),
    the latest being the best; and held-out logits of the best ones
    (``oof_after_epoch_<e>``). Returns the history."""
    out_dir = out_dir or new_work_dir(spark, "train_on_soft_labels")
    targets = soft_labels(spark, data_dir).select("image_id", "target")
    rows = labelled_fold_rows(spark, data_dir, k=k, features=map_values(spark, data_dir)).join(targets, "image_id")
    rows = sinks.write_once(rows.select("row_no", "image_id", "fold", "label", "target", "features"), os.path.join(out_dir, "rows"))
    widen, width = Wh.stepped_features(), 1793
    path = os.path.join(out_dir, "epochs")
    heads, start = np.zeros((k, N_CLASSES, width)), 0
    if sinks.table_exists(spark, path):
        done = spark.read.schema(SOFT_SCHEMA).parquet(path)
        start = done.agg(F.max("epoch")).first()[0] + 1
        for r in done.where(F.col("epoch") == start - 1).collect():
            heads[r["fold"]] = np.array(r["theta"]).reshape(N_CLASSES, width)
    now = [tries[0] for tries in Sh.measure(rows, heads[:, None], widen)] if start < epochs else []
    for epoch in range(start, epochs):
        slope = np.stack([m.slope for m in now]) + reg * heads
        n_train = np.maximum([m.n_train for m in now], 1)[:, None, None]
        move = Sh.newton_direction(slope, lambda way: Sh.curvature(rows, heads, way, widen) / n_train + reg * way, steps)
        tried = heads[:, None] + np.array(Sh.LENGTHS)[:, None, None] * move[:, None]
        found = Sh.measure(rows, tried, widen)
        best = [int(np.argmin([m.train_loss + reg / 2 * (h * h).sum() for m, h in zip(*pair)])) for pair in zip(found, tried)]
        heads = np.stack([tries[b] for tries, b in zip(tried, best)])
        now = [tries[b] for tries, b in zip(found, best)]
        records = [(f, epoch, float(m.train_loss) if m.n_train else None, *([float(m.valid_loss), float(np.trace(m.confusion) / m.n_valid),
                    T.macro_f1_from_confusion(m.confusion)] if m.n_valid else [None] * 3), m.n_train, m.n_valid, heads[f].ravel().tolist())
                   for f, m in enumerate(now)]
        spark.createDataFrame(records, SOFT_SCHEMA).coalesce(1).write.mode("append").partitionBy("epoch").parquet(path)
    history = spark.read.schema(SOFT_SCHEMA).parquet(path)

    def score(rows: DataFrame, theta: np.ndarray) -> DataFrame:
        return Wh.held_out_logits(rows, [("soft", f) for f in range(len(theta))], theta, widen).drop("loss_name")

    _write_retained(spark, history, rows, out_dir, width, keep, score)
    return history.select(*SOFT_COLUMNS)
