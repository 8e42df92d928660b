"""Ensemble members' test scores: current rows, sigmoid scores, view, fold
and model averages, class choice and top-n flags.

Averages are element-wise ``avg`` aggregates over a fixed class width, so
each level is a partial-then-final aggregate and no row's views, folds or
models are gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.operators.ordering import greatest
from canopy.operators.probabilities import with_softmax
from canopy.session import materialize

MEMBER_KEY = ("row_no", "model_id", "fold", "view")
COPY_KEY = ("row_no", "model_id", "fold", "view", "scored_at")
N_CLASSES = 5


def sigmoid_scores(logits) -> F.Column:
    """Element-wise logistic of usable logits, else null."""
    return F.when(A.usable(logits), A.sigmoid_array(logits))


def current_member_rows(scores: DataFrame) -> DataFrame:
    """One row per (row_no, model_id, fold, view): the latest scored_at wins,
    whatever the arrival order. ``n_copies`` counts every input row of the
    key, copies and superseded rows included. Rows tied on scored_at should
    be copies; if they are not, non-null logits win, then the larger array."""
    latest = scores.groupBy(*MEMBER_KEY).agg(
        F.max(F.struct("scored_at", F.col("logits").isNotNull().alias("_has"), "logits"))
        .alias("_w"),
        F.count(F.lit(1)).alias("n_copies"))
    return latest.select(*MEMBER_KEY, F.col("_w.scored_at").alias("scored_at"),
                         F.col("_w.logits").alias("logits"),
                         sigmoid_scores("_w.logits").alias("scores"), "n_copies")


def elementwise_avg(c: str, width: int):
    """Aggregate: the element-wise mean of an array column of ``width`` elements.
    A longer array is an error, since its other elements would be lost."""
    fits = F.when(F.size(c) > width, F.raise_error(F.lit(f"more than {width} values in {c}"))).otherwise(F.col(c))
    return F.array(*[F.avg(F.get(fits, j)) for j in range(width)])


def average_views(current: DataFrame, width: int = N_CLASSES) -> DataFrame:
    """Per (row_no, model_id, fold): mean of the non-null view scores."""
    return (current.where(F.col("scores").isNotNull())
            .groupBy("row_no", "model_id", "fold")
            .agg(F.count(F.lit(1)).cast("int").alias("n_views"),
                 elementwise_avg("scores", width).alias("scores")))


def average_members(views: DataFrame, width: int = N_CLASSES) -> DataFrame:
    """Views, then folds, then models: per row_no, the mean over models of
    each model's mean over folds, so extra views give a model no weight."""
    per_model = views.groupBy("row_no", "model_id").agg(elementwise_avg("scores", width)
                                                         .alias("scores"))
    return per_model.groupBy("row_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_models"),
        elementwise_avg("scores", width).alias("scores"))


def ensemble_average(current: DataFrame, test_lines: DataFrame,
                     width: int = N_CLASSES) -> DataFrame:
    """One row per test line with the averaged scores and the chosen class."""
    averaged = average_members(average_views(current, width), width)
    return (test_lines.select("row_no").join(averaged, "row_no", "left")
            .select("row_no", F.coalesce("n_models", F.lit(0)).alias("n_models"), "scores",
                    A.guarded_argmax("scores").alias("class_id")))


def name_classes(df: DataFrame, class_names: DataFrame, id_col: str = "class_id",
                 out: str = "class_name") -> DataFrame:
    """Add the dictionary name of ``id_col``; unknown or null ids give null.
    """
    names = class_names.select(F.col("class_id").alias("_cid"), F.col("class_name").alias(out))
    return df.join(names, F.col(id_col) == F.col("_cid"), "left").drop("_cid")


def flag_top_n(ensemble: DataFrame, n: int, class_id: int = 0) -> DataFrame:
    """Flag the ``n`` lines with the highest score for ``class_id``.

    NaN and null rank after every number; among equal scores the lower
    row_no ranks first. Exactly ``min(n, lines)`` flags are 1.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    scored = materialize(ensemble.select("row_no", F.get(F.col("scores"), class_id).alias("score")))
    # The n-th score and the last row_no that has it are found by counting, so no row is sorted or moved.
    ranked = scored.withColumn("_score", F.nanvl("score", F.lit(None).cast("double")))
    last, above = greatest(ranked, "_score", n)
    if last is None:
        tied, chosen = F.col("_score").isNull(), F.col("_score").isNotNull()
    else:
        tied, chosen = F.col("_score") == last, F.col("_score") > last
    row, _ = greatest(ranked.where(tied).select((-F.col("row_no")).alias("_before")), "_before", n - above)
    among = F.lit(n > above) if row is None else F.col("row_no") <= -row
    flag = F.coalesce(chosen, F.lit(False)) | (F.coalesce(tied, F.lit(False)) & among)
    return ranked.select("row_no", "score", (flag & F.lit(n > 0)).cast("int").alias("flag"))


def held_out_scores(val_logits: DataFrame, labels: DataFrame, width: int = N_CLASSES) -> DataFrame:
    """Per labelled image, model and fold: the number of usable views and the
    mean of their sigmoid scores. Rows equal in all key columns are copies."""
    views = val_logits.dropDuplicates(["image_id", "model_id", "fold", "view"]).join(labels, "image_id")
    scores = F.when(A.usable("logits", width), A.sigmoid_array("logits"))
    return (views.withColumn("scores", scores).groupBy("image_id", "model_id", "fold", "label")
            .agg(F.count("scores").alias("n_views"), elementwise_avg("scores", width).alias("scores")))


def subset_predictions(scored: DataFrame, models: list[str], width: int = N_CLASSES) -> DataFrame:
    """The class each set of ``models`` predicts for each image that all of
    them scored: ``members, n_models, label, prediction``.

    ``scored`` holds the ``image_id, model_id, fold, label, scores`` of usable
    images. A model's scores are averaged over folds, a set's over its models."""
    per_model = scored.groupBy("image_id", "label", "model_id").agg(elementwise_avg("scores", width).alias("scores"))
    # At most one entry for each model, so the list stays as short as ``models``.
    images = (per_model.groupBy("image_id", "label")
              .agg(F.sort_array(F.collect_list(F.struct("model_id", "scores"))).alias("_models"))
              .where(F.size("_models") == len(models)))
    sets = F.explode(F.sequence(F.lit(1), F.lit(2 ** len(models) - 1)))
    chosen = F.filter("_models", lambda _, i: F.expr("_set").bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0)
    totals = F.array(*[F.aggregate("_chosen", F.lit(0.0), lambda s, m: s + F.get(m["scores"], c))
                       for c in range(width)])
    return (images.withColumn("_set", sets).withColumn("_chosen", chosen)
            .select(F.array_join("_chosen.model_id", "+").alias("members"), F.size("_chosen").alias("n_models"),
                    "label", A.argmax(F.transform(totals, lambda v: v / F.size("_chosen"))).alias("prediction")))


def member_agreement(current: DataFrame, ensemble: DataFrame, width: int = N_CLASSES) -> DataFrame:
    """Per test line, how many models' own averaged scores (views, then
    folds) pick the ensemble's class, and that share of the models."""
    per_model = average_views(current, width).groupBy("row_no", "model_id").agg(
        elementwise_avg("scores", width).alias("scores"))
    votes = per_model.select("row_no", A.guarded_argmax("scores").alias("model_class"))
    chosen = ensemble.select("row_no", "class_id", "n_models")
    counted = votes.join(chosen, "row_no").groupBy("row_no").agg(
        F.sum((F.col("model_class") == F.col("class_id")).cast("int")).alias("n_agree"))
    return (chosen.join(counted, "row_no", "left")
            .select("row_no", "class_id", "n_models",
                    F.coalesce("n_agree", F.lit(0)).cast("int").alias("n_agree"),
                    F.when(F.col("n_models") > 0, F.coalesce("n_agree", F.lit(0)) / F.col("n_models"))
                    .alias("agreement")))


def member_probabilities(val_logits: DataFrame, labels: DataFrame, width: int = N_CLASSES) -> DataFrame:
    """Per labelled image and model with a usable view: the softmax of its logits,
    averaged over views, then over folds. Rows equal in all key columns are copies."""
    views = (val_logits.dropDuplicates(["image_id", "model_id", "fold", "view"])
             .where(A.usable("logits", width)).join(labels, "image_id"))
    per_fold = with_softmax(views, "logits", "p").groupBy("image_id", "label", "model_id", "fold").agg(elementwise_avg("p", width).alias("p"))
    return per_fold.groupBy("image_id", "label", "model_id").agg(elementwise_avg("p", width).alias("p"))


def soft_labels(members: DataFrame, share: float = 0.4, width: int = N_CLASSES) -> DataFrame:
    """Each image's label mixed with what its members predict: ``image_id, label,
    n_models, p, target``. ``share`` is the weight of the prediction."""
    images = members.groupBy("image_id", "label").agg(F.count("*").cast("int").alias("n_models"), elementwise_avg("p", width).alias("p"))
    target = F.transform("p", lambda v, i: F.when(i == F.col("label"), 1 - share).otherwise(0.0) + share * v)
    return images.select("image_id", "label", "n_models", "p", target.alias("target"))


def full_ensemble_scores(scored: DataFrame, n_models: int, width: int = N_CLASSES) -> DataFrame:
    """``image_id, label, scores`` of the images that all ``n_models`` members
    scored, averaged over folds, then over models. ``scored`` is as in
    :func:`subset_predictions`."""
    per_model = scored.groupBy("image_id", "label", "model_id").agg(elementwise_avg("scores", width).alias("scores"))
    return (per_model.groupBy("image_id", "label").agg(F.count("*").alias("_n"), elementwise_avg("scores", width).alias("scores"))
            .where(F.col("_n") == n_models).drop("_n"))
