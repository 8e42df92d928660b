"""Jobs over backbone feature maps and stored linear-head checkpoints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.functions.text import file_name
from canopy.operators import evaluation as E
from canopy.operators import folds as Fo
from canopy.operators import heads as Hd
from canopy.operators.ensemble import name_classes
from canopy.operators.manifests import image_labels, valid_rows
from canopy.plans.history import best_heads
from canopy.session import materialize
from canopy.sources.tables import load

CKPT = ("run_id", "fold", "epoch")


def pool_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature map, the mean of each channel over its spatial positions."""
    return Hd.pool_features(load(spark, data_dir, "feature_maps"))


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image_id, the pooled features of its smallest fmap_id with non-null features."""
    return Hd.image_features(pool_features(spark, data_dir))


def map_values(spark: SparkSession, data_dir: str, size: int = 256) -> DataFrame:
    """Per image_id, the values of its smallest fmap_id whose map is ``size`` finite numbers."""
    maps = load(spark, data_dir, "feature_maps").where(A.usable("fmap", size))
    return Hd.image_features(maps.select("fmap_id", "image_id", F.col("fmap").alias("features")))


def test_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test line with the pooled features of the image it names, if any:
    ``row_no, image_id, features``."""
    lines = load(spark, data_dir, "test_manifest").select("row_no", file_name("file").alias("image_id"))
    lines = lines.withColumn("image_id", F.when(F.col("image_id") != "", F.col("image_id")))
    return lines.join(image_features(spark, data_dir).select("image_id", "features"), "image_id", "left")


def labelled_fold_rows(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 5,
                       features: DataFrame | None = None) -> DataFrame:
    """Fold table rows (one per valid manifest line) whose image has an
    agreed label and ``features`` (pooled ones by default): ``row_no,
    image_id, fold, label, features``."""
    manifest = load(spark, data_dir, "train_manifest")
    valid = valid_rows(manifest)
    folds = Fo.assign_cv_folds(valid, seed, k)
    labelled = folds.join(image_labels(valid).select("image_id"), "image_id", "left_semi")
    if features is None:
        features = image_features(spark, data_dir)
    return labelled.join(features, "image_id") \
        .select("row_no", "image_id", "fold", "label", "features")


def apply_head(spark: SparkSession, data_dir: str, run_id: str | None = None,
               fold: int | None = None, epoch: int | None = None) -> DataFrame:
    """Logits of one stored checkpoint for every pooled feature map.

    Without a checkpoint key, the first stored checkpoint in key order is used.
    """
    weights = load(spark, data_dir, "head_weights")
    if run_id is None:
        first = weights.select(*CKPT).orderBy(*CKPT).first()
        run_id, fold, epoch = first["run_id"], first["fold"], first["epoch"]
    head = weights.where((F.col("run_id") == run_id) & (F.col("fold") == fold)
                         & (F.col("epoch") == epoch))
    return Hd.apply_one_head(pool_features(spark, data_dir), head) \
        .select("fmap_id", "image_id", "logits")


def _key_stats(keys: DataFrame) -> dict[int, int]:
    """Number of checkpoint keys per weight width (a handful of widths)."""
    return {r["dim"]: r["n"] for r in keys.groupBy("dim").agg(F.count(F.lit(1)).alias("n"))
            .collect()}


def _chunks(spark: SparkSession, heads: DataFrame, keys: DataFrame, widths: dict[int, int]):
    """Split checkpoint keys into passes of one weight width whose weights
    fit one broadcast; every key lands in exactly one pass."""
    for dim, n in sorted(widths.items()):
        n_chunks = Hd.chunk_ids(n, dim)
        part = F.pmod(F.xxhash64(*CKPT), F.lit(n_chunks))
        for i in range(n_chunks):
            chunk_keys = keys.where((F.col("dim") == dim) & (part == i))
            yield heads.join(chunk_keys.select(*CKPT), list(CKPT), "left_semi")


def evaluate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy, accuracy and macro-F1 of every valid stored checkpoint
    on its own fold's validation rows."""
    weights = load(spark, data_dir, "head_weights").dropDuplicates([*CKPT, "class_id"])
    checkpoints = Hd.valid_checkpoints(weights)
    rows = materialize(labelled_fold_rows(spark, data_dir).select("fold", "label", "features"))
    parts = []
    for chunk in _chunks(spark, weights, checkpoints, _key_stats(checkpoints)):
        keys, w, b = Hd.head_arrays(chunk, CKPT)
        if not keys:
            continue
        index = spark.createDataFrame([(i, *k) for i, k in enumerate(keys)],
                                      "head int, run_id string, fold int, epoch int")
        cells = Hd.head_cells(rows, w, b, np.array([k[1] for k in keys]))
        parts.append(cells.join(F.broadcast(index), "head").drop("head"))
    if parts:
        cells = parts[0]
        for p in parts[1:]:
            cells = cells.unionByName(p)
        cells = materialize(cells.groupBy(*CKPT, "label", "prediction")
                            .agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"))
                            .withColumn("ok", F.lit(True)).withColumn("loss_name", F.lit("CE")))
        table = E.metrics_table(cells, CKPT, batched=False)
    else:
        table = None
    base = checkpoints.select(*CKPT)
    if table is None:
        return base.select(*CKPT, F.lit(0).cast("long").alias("n_rows"),
                           *[F.lit(None).cast("double").alias(c)
                             for c in ("val_loss", "accuracy", "macro_f1")])
    return (base.join(table, list(CKPT), "left")
            .select(*CKPT, F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    "val_loss", "accuracy", "macro_f1"))


def score_with_retained_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean softmax of every logged run's best retained head for each test
    line's pooled features, with the class and its name.

    Heads are broadcast in passes of bounded size; with more than one pass,
    each pass adds its probability sums per line and a partial aggregate
    totals them.
    """
    heads = best_heads(spark, data_dir)
    keys = heads.groupBy(*CKPT).agg(F.max(F.size("weights")).alias("dim"))
    widths = _key_stats(keys)
    n_heads = sum(widths.values())
    rows = materialize(test_line_features(spark, data_dir))
    if n_heads == 0:
        scored = rows.withColumn("prob", F.lit(None).cast("array<double>"))
    else:
        passes = []
        for chunk in _chunks(spark, heads, keys, widths):
            _, w, b = Hd.head_arrays(chunk, CKPT)
            if len(w):
                passes.append(Hd.mean_head_probabilities(rows, w, b, total=True))
        if len(passes) == 1:
            scored = passes[0]
        else:
            union = passes[0]
            for p in passes[1:]:
                union = union.unionByName(p)
            scored = union.groupBy("row_no", "image_id").agg(
                F.array(*[F.sum(F.get(F.col("prob"), c)) for c in range(Hd.N_CLASSES)])
                .alias("prob"), F.count(F.col("prob")).alias("_n"))
            scored = scored.withColumn("prob", F.when(F.col("_n") > 0, F.col("prob")))
        scored = scored.withColumn("prob", F.transform("prob", lambda v: v / F.lit(float(n_heads))))
    classes = scored.select("row_no", "image_id", F.lit(n_heads).cast("int").alias("n_heads"),
                            "prob", A.guarded_argmax("prob").alias("class_id"))
    return name_classes(classes, load(spark, data_dir, "class_names")) \
        .select("row_no", "image_id", "n_heads", "prob", "class_id", "class_name")
