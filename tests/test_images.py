"""PNG decoding and image kernels, per pixel and through Spark."""

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from canopy.plans import inference


RNG = np.random.default_rng(7)
RGB = RNG.integers(0, 256, size=(4, 5, 3), dtype=np.uint8)


def _resize_per_pixel(img, oh, ow):
    h, w, c = img.shape
    out = np.zeros((oh, ow, c))
    for y in range(oh):
        for x in range(ow):
            sy = min(max((y + 0.5) * h / oh - 0.5, 0), h - 1)
            sx = min(max((x + 0.5) * w / ow - 0.5, 0), w - 1)
            y0, x0 = int(np.floor(sy)), int(np.floor(sx))
            y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
            fy, fx = sy - y0, sx - x0
            out[y, x] = ((1 - fy) * ((1 - fx) * img[y0, x0] + fx * img[y0, x1])
                         + fy * ((1 - fx) * img[y1, x0] + fx * img[y1, x1]))
    return np.floor(out + 0.5).astype(np.uint8)


def _two_images(spark):
    """Two made-up images of different sizes, all black and all white, decoded."""
    pixels = [(1, 2, 3, 3, bytes(18)), (2, 5, 4, 3, b"\xff" * 60)]
    return spark.createDataFrame(pixels, "id long, height int, width int, channels int, data binary").coalesce(1)


def test_tensors_are_scored_where_they_are_made(spark):
    def make_model():
        return lambda batch: np.stack([batch.mean(axis=(1, 2, 3)), np.full(len(batch), len(batch))], axis=1)

    scored = inference.score_images(_two_images(spark), make_model, size=8, gray=True)
    assert {r.id: r.outputs for r in scored.collect()} == {1: [0.0, 2.0], 2: [1.0, 2.0]}
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "values" not in plan


def test_model_must_score_each_image(spark):
    with pytest.raises(Exception, match="the model gave outputs of shape"):
        inference.score_images(_two_images(spark), lambda: lambda batch: batch.mean(axis=(1, 2, 3)), size=8).collect()
