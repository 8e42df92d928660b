"""Batch inference with a user-supplied image model: test manifest to
decoded, resized and normalised tensors, model outputs in batches, sigmoid
scores, classes, names and the submission file."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.operators import images as I
from canopy.operators.ensemble import name_classes
from canopy.operators.manifests import resolve_test_manifest
from canopy.plans.ensemble import write_submission
from canopy.plans.images import decoded_images, readable_images
from canopy.session import new_work_dir
from canopy.sources import sinks
from canopy.sources.tables import load


def score_images(images: DataFrame, make_predict_fn: Callable, size: int = 512, batch_size: int = 64,
                 gray: bool = False, keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` and ``outputs``: the model's vector per decoded image.

    Images are resized, normalised and scored in one pass, in batches of up to
    ``batch_size`` tensors shaped (3, size, size), or (1, size, size) with
    ``gray``. ``make_predict_fn`` is called once per Python worker and returns
    ``predict(batch) -> array``."""
    return I.normalize(images, keep, I.resize_kernel(size, gray), make_predict_fn=make_predict_fn, batch_size=batch_size)


def score_with_model(spark: SparkSession, data_dir: str, make_predict_fn: Callable,
                     n_outputs: int = 5, size: int = 512, batch_size: int = 64) -> DataFrame:
    """Model outputs for every decodable test image: ``id, outputs``."""
    inputs = I.test_inputs(load(spark, data_dir, "test_manifest"))
    decoded = I.decode_images(inputs, load(spark, data_dir, "image_files"))
    return score_images(decoded.where(F.col("status") == "ok"), make_predict_fn, size, batch_size)


def infer_with_model(spark: SparkSession, data_dir: str, make_predict_fn: Callable,
                     n_outputs: int = 5, size: int = 512, batch_size: int = 64,
                     out_dir: str | None = None) -> DataFrame:
    """Whole inference job. Writes the sigmoid score table and the
    submission (or the report of lines without a class) under ``out_dir``
    and returns one row per test line: ``row_no, position, scores,
    class_id, class_name``. The class is the argmax of the model outputs,
    since sigmoid scores of large outputs tie at 1.0."""
    out_dir = out_dir or new_work_dir(spark, "infer_with_model")
    outputs = score_with_model(spark, data_dir, make_predict_fn, n_outputs, size, batch_size)
    scored = outputs.select(F.col("id").alias("row_no"),
                            F.when(A.usable("outputs"), A.sigmoid_array("outputs")).alias("scores"),
                            A.guarded_argmax("outputs").alias("class_id"))
    scored = sinks.write_new(scored, os.path.join(out_dir, "scores"))
    lines = resolve_test_manifest(load(spark, data_dir, "test_manifest")).select("row_no", "position")
    rows = name_classes(lines.join(scored, "row_no", "left"), load(spark, data_dir, "class_names"))
    rows = rows.select("row_no", "position", "scores", "class_id", "class_name")
    rows = sinks.write_new(rows, os.path.join(out_dir, "named"))
    write_submission(rows, out_dir)
    return rows


def score_gray_images(spark: SparkSession, data_dir: str, make_predict_fn: Callable,
                      size: int = 512, batch_size: int = 64, out_dir: str | None = None) -> DataFrame:
    """Sigmoid scores and class of every readable training and test image from
    a model of one-channel tensors: ``split, id, scores, class_id, label``.
    Rows without a readable image are listed in ``<out_dir>/left_out``."""
    out_dir = out_dir or new_work_dir(spark, "score_gray_images")
    ok = readable_images(decoded_images(spark, data_dir), out_dir)
    outputs = score_images(ok, make_predict_fn, size, batch_size, gray=True, keep=("split", "id", "label"))
    scored = outputs.withColumn("scores", F.when(A.usable("outputs"), A.sigmoid_array("outputs")))
    return scored.select("split", "id", "scores", A.guarded_argmax("scores").alias("class_id"), "label")
