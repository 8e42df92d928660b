"""Jobs that use held-out scores: soft labels, member weights, class
thresholds, metric intervals and calibrated confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.operators import ensemble as X
from canopy.operators import evaluation as E
from canopy.operators import tuning as Tu
from canopy.operators.manifests import image_labels, valid_rows
from canopy.sources.tables import load


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return image_labels(valid_rows(load(spark, data_dir, "train_manifest")))


def _models(spark: SparkSession, data_dir: str) -> list[str]:
    members = load(spark, data_dir, "member_val_logits").select("model_id").distinct()
    return sorted((r[0] for r in members.collect()), key=str.encode)


def soft_labels(spark: SparkSession, data_dir: str, share: float = 0.4) -> DataFrame:
    """Each labelled image's class mixed with what members that never trained on it predict."""
    members = X.member_probabilities(load(spark, data_dir, "member_val_logits"), _labels(spark, data_dir))
    return X.soft_labels(members, share)


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of each member that makes held-out images likeliest, and the
    loss beside that of equal weights."""
    models = _models(spark, data_dir)
    members = X.member_probabilities(load(spark, data_dir, "member_val_logits"), _labels(spark, data_dir))
    true = F.greatest(F.get("p", F.col("label")), F.lit(1e-7))
    # At most one entry for each model.
    listed = members.groupBy("image_id").agg(F.sort_array(F.collect_list(F.struct("model_id", true.alias("p")))).alias("m"))
    images = listed.where(F.size("m") == len(models)).select(F.col("m.p").alias("p"))
    weights, n, loss, equal = Tu.member_weights(images, len(models))
    return spark.createDataFrame([(m, float(w), n, loss, equal) for m, w in zip(models, weights)],
                                 "model_id string, weight double, n_images bigint, loss double, equal_loss double")


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the ensemble score from which a held-out image should count as the class."""
    scored = X.held_out_scores(load(spark, data_dir, "member_val_logits"), _labels(spark, data_dir)).where("n_views > 0")
    return Tu.best_thresholds(X.full_ensemble_scores(scored, len(_models(spark, data_dir))))


def _last_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with usable logits of the last epoch of every run and fold."""
    last = E.last_epoch_rows(load(spark, data_dir, "val_logits"))
    return E.attach_labels(last, load(spark, data_dir, "train_manifest")).where(A.usable("logits", E.N_CLASSES))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro-F1 of every run's folds at their last epoch, with 95 % intervals."""
    rows = _last_epoch(spark, data_dir).withColumn("prediction", A.argmax("logits"))
    return Tu.metric_intervals(rows.groupBy("run_id", "fold", "label", "prediction").agg(F.count("*").alias("n_rows")), ["run_id", "fold"])


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One temperature per run and fold, with loss and calibration error before and after."""
    return Tu.calibrate(_last_epoch(spark, data_dir), ["run_id", "fold"])
