"""Choices made on held-out images: class thresholds, member weights and
temperatures, and how far metrics can be trusted.

Rows are reduced to small tables first: scores to counts, predictions to a
confusion matrix. What is fitted step by step reads a narrow written table once
a step and takes sums from it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.operators.ordering import running_totals
from canopy.session import materialize, ship_package

N_CLASSES = 5


def best_thresholds(scored: DataFrame, width: int = N_CLASSES) -> DataFrame:
    """Per class, the score from which an image counts as the class at the best F1.

    ``scored`` has ``label`` and ``scores``. Every distinct score is tried; among
    equal F1 the highest threshold wins. ``f1_half`` is the F1 at 0.5. A class that
    no image has gets nulls.
    """
    classes = F.posexplode("scores").alias("class_id", "score")
    found = scored.select("label", classes).groupBy("class_id", "score").agg(
        F.count("*").alias("n_found"), F.count_if(F.col("label") == F.col("class_id")).alias("tp"))
    found = materialize(found)
    half = F.col("score") >= 0.5
    totals = found.groupBy("class_id").agg(
        F.sum("tp").alias("n_pos"), F.sum(F.when(half, F.col("tp")).otherwise(0)).alias("tp_half"),
        F.sum(F.when(half, F.col("n_found")).otherwise(0)).alias("found_half"))
    running = running_totals(found, [F.col("score").desc()], ["class_id"], ["n_found", "tp"])
    f1 = 2 * F.col("tp") / (F.col("n_pos") + F.col("n_found"))
    best = running.join(F.broadcast(totals), "class_id").groupBy("class_id").agg(
        F.max(F.struct(f1.alias("f1"), "score", "n_found")).alias("best"))
    grid = scored.sparkSession.range(width).select(F.col("id").cast("int").alias("class_id"))
    some = F.col("n_pos") > 0
    return grid.join(totals, "class_id", "left").join(best, "class_id", "left").select(
        "class_id", F.coalesce("n_pos", F.lit(0)).alias("n_pos"), F.when(some, F.col("best.score")).alias("threshold"),
        F.when(some, F.col("best.n_found")).alias("n_found"), F.when(some, F.col("best.f1")).alias("f1"),
        F.when(some, 2 * F.col("tp_half") / (F.col("n_pos") + F.col("found_half"))).alias("f1_half"))


def _nearest_weights(v: np.ndarray) -> np.ndarray:
    """The weights (at least 0, sum 1) closest to ``v``."""
    falling = np.sort(v)[::-1]
    excess = (np.cumsum(falling) - 1) / np.arange(1, len(v) + 1)
    return np.maximum(v - excess[np.flatnonzero(falling > excess)[-1]], 0)


def _better_weights(w: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Weights that minimise the loss as a parabola around ``w``."""
    rate = 1 / max(np.linalg.eigvalsh(curve)[-1], 1e-12)
    new = w
    for _ in range(3000):
        new = _nearest_weights(new - rate * (slope + curve @ (new - w)))
    return new


def member_weights(images: DataFrame, n_models: int, gap: float = 1e-6, steps: int = 500) -> tuple[np.ndarray, int, float | None, float | None]:
    """Weights of members that minimise the mean of ``-ln(sum of w[m] * p[m])``.

    ``images`` has a row for each image with ``p``, the probability that each
    member gives its true class. Returns the weights, the number of images, their
    loss and that of equal weights. Each step reads the images once, for the
    loss, its slope and its curvature. The greatest slope bounds what is left to
    gain, and the search ends below ``gap``.
    """
    images, pairs = materialize(images), [(i, j) for i in range(n_models) for j in range(i, n_models)]

    def measure(w: np.ndarray) -> tuple[int, float | None, np.ndarray, np.ndarray]:
        p = [F.get("p", i) for i in range(n_models)]
        mixed = sum((F.lit(float(w[i])) * p[i] for i in range(n_models)), F.lit(0.0))
        shares = images.select(mixed.alias("mixed"), *[(p[i] / mixed).alias(f"r{i}") for i in range(n_models)])
        n, loss, *sums = shares.agg(F.count("*"), F.avg(-F.log("mixed")), *[F.avg(f"r{i}") for i in range(n_models)],
                                    *[F.avg(F.col(f"r{i}") * F.col(f"r{j}")) for i, j in pairs]).first()
        if not n:
            return 0, None, np.zeros(n_models), np.zeros((n_models, n_models))
        curve = np.zeros((n_models, n_models))
        for (i, j), value in zip(pairs, sums[n_models:]):
            curve[i, j] = curve[j, i] = value
        return n, loss, np.array(sums[:n_models]), curve

    best = np.full(n_models, 1 / max(n_models, 1))
    n, loss, gain, curve = measure(best)
    equal = loss
    for _ in range(steps):
        if not n or gain.max() - 1 <= gap:
            break
        tried = _better_weights(best, -gain, curve)
        # A weight of zero could never grow again by the safe step below.
        tried = (1 - 1e-9) * tried + 1e-9 * best
        now = measure(tried)
        if now[1] >= loss:
            tried = best * gain  # never raises the loss
            tried /= tried.sum()
            now = measure(tried)
            if now[1] >= loss:
                break
        best, (_, loss, gain, curve) = tried, now
    return best, n, loss, equal


def metric_intervals(confusion: DataFrame, groups: list[str], resamples: int = 4000, middle: float = 0.95, width: int = N_CLASSES) -> DataFrame:
    """Accuracy and macro-F1 per group with the interval that resampling gives.

    ``confusion`` counts each group's rows by label and prediction (``n_rows``). A
    resample takes every row a Poisson(1) number of times. The rows of one cell
    then come to a Poisson number with the cell's count as mean, so drawing cells
    is the same as drawing rows. Draws are seeded by the group's key.
    """
    ship_package(confusion.sparkSession)
    cell = F.col("label") * width + F.col("prediction")
    counts = [F.sum(F.when(cell == i, F.col("n_rows")).otherwise(0)) for i in range(width * width)]
    table = confusion.groupBy(*groups).agg(F.array(*counts).alias("cells"))
    key = F.to_json(F.struct(*groups))
    names = ["n_rows", *[m + end for m in ("accuracy", "macro_f1") for end in ("", "_low", "_high")]]

    def metrics(cells: np.ndarray) -> np.ndarray:
        """Accuracy and macro-F1 of each confusion matrix."""
        right = np.diagonal(cells, axis1=1, axis2=2)
        both = cells.sum(axis=1) + cells.sum(axis=2)
        f1 = np.divide(2.0 * right, both, out=np.zeros(both.shape), where=both > 0)
        return np.stack([right.sum(axis=1) / cells.sum(axis=(1, 2)), f1.sum(axis=1) / (both > 0).sum(axis=1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, cells in zip(batch.column("_key").to_pylist(), batch.column("cells").to_pylist()):
                cells = np.array(cells, np.int64).reshape(1, width, width)
                drawn = np.random.Generator(np.random.Philox(zlib.crc32(name.encode()))).poisson(cells, (resamples, width, width))
                drawn = np.sort(metrics(drawn[drawn.any(axis=(1, 2))]), axis=1)
                last = drawn.shape[1] - 1
                low = round(last * (1 - middle) / 2)
                rows.append([cells.sum(), *[v for m, d in zip(metrics(cells)[:, 0], drawn) for v in (m, d[low], d[last - low])]])
            values = [pa.array(np.array(v), pa.float64()) for v in zip(*rows)] or [pa.array([], pa.float64())] * len(names)
            yield pa.RecordBatch.from_arrays([*(batch.column(g) for g in groups), *values], names=[*groups, *names])

    schema = ", ".join(f"{g} {table.schema[g].dataType.simpleString()}" for g in groups)
    made = table.withColumn("_key", key).mapInArrow(run, f"{schema}, {', '.join(f'{n} double' for n in names)}")
    return made.withColumn("n_rows", F.col("n_rows").cast("long"))


COLDEST, HOTTEST = 0.05, 20.0


def calibrate(labelled: DataFrame, groups: list[str], gap: float = 2e-5, bins: int = 15, points: int = 10, width: int = N_CLASSES) -> DataFrame:
    """One temperature per group that minimises the mean cross-entropy.

    ``labelled`` has usable ``logits`` and a ``label``. The loss has one minimum
    over the inverse temperature, which lies where its slope changes sign. All
    groups are fitted at once: a step takes the slope at ``points`` values and goes
    on between the two that enclose the minimum. The slope times their distance
    bounds what is left to gain. Groups that are done are not read again.
    """
    below = F.transform("logits", lambda v: v - F.array_max("logits"))
    rows = labelled.select(*groups, below.alias("_z"), F.get("logits", F.col("label")).alias("_own"), F.array_max("logits").alias("_most"),
                           (A.argmax("logits") == F.col("label")).cast("double").alias("right"))
    z = [F.col(f"z{i}") for i in range(width)]
    rows = materialize(rows.select(*groups, *[F.get("_z", i).alias(f"z{i}") for i in range(width)],
                                   (F.col("_own") - F.col("_most")).alias("own"), "right"))

    def slope(b):
        weights = [F.exp(b * v) for v in z]
        return sum((v * w for v, w in zip(z, weights)), F.lit(0.0)) / sum(weights, F.lit(0.0)) - F.col("own")

    state = rows.select(*groups).distinct().withColumns({"low": F.lit(1 / HOTTEST), "high": F.lit(1 / COLDEST)})
    finished = []
    while state.limit(1).count():
        tried = [F.col("low") * F.pow(F.col("high") / F.col("low"), F.lit(i / (points - 1))) for i in range(points)]
        slopes = rows.join(state, groups).groupBy(*groups).agg(
            F.array(*[F.first(b) for b in tried]).alias("b"), F.array(*[F.avg(slope(b)) for b in tried]).alias("slope"))
        falling = slopes.withColumn("n", F.size(F.filter("slope", lambda v: v < 0)))
        # Both ends are among the values; at one of them lies the minimum of a slope that keeps its sign.
        low, high = F.greatest(F.col("n") - 1, F.lit(0)), F.least("n", F.lit(points - 1))
        ends = falling.select(*groups, F.get("b", low).alias("low"), F.get("b", high).alias("high"),
                              F.abs(F.get("slope", low)).alias("at_low"), F.abs(F.get("slope", high)).alias("at_high"))
        left = F.least("at_low", "at_high") * (F.col("high") - F.col("low"))
        ends = materialize(ends.withColumn("done", (left <= gap) | (F.col("high") / F.col("low") < 1 + 1e-12)))
        finished.append(ends.where("done").select(*groups, F.when(F.col("at_low") < F.col("at_high"), F.col("low")).otherwise(F.col("high")).alias("b")))
        state = ends.where("not done").select(*groups, "low", "high")
    fitted = finished[0] if finished else state.select(*groups, F.col("low").alias("b"))
    for part in finished[1:]:
        fitted = fitted.unionByName(part)
    both = F.explode(F.array(F.struct(F.lit("before").alias("when"), F.lit(1.0).alias("b")), F.struct(F.lit("after").alias("when"), F.col("b").alias("b"))))
    scored = (rows.join(fitted.select(*groups, both.alias("_t")).select(*groups, "_t.*"), groups)
              .withColumn("s", sum((F.exp(F.col("b") * v) for v in z), F.lit(0.0))))
    # The largest probability belongs to the logit that is 0 here.
    sure = 1 / F.col("s")
    cells = scored.groupBy(*groups, "when", "b", F.least(F.floor(bins * sure), F.lit(bins - 1)).alias("bin")).agg(
        F.count("*").alias("n"), F.sum("right").alias("n_right"), F.sum(sure).alias("sure"), F.sum(F.log("s") - F.col("b") * F.col("own")).alias("loss"))
    total = cells.groupBy(*groups).pivot("when", ["before", "after"]).agg(
        F.sum("n").alias("n"), F.max("b").alias("b"), (F.sum("loss") / F.sum("n")).alias("loss"),
        (F.sum(F.abs(F.col("n_right") - F.col("sure"))) / F.sum("n")).alias("error"))
    return total.select(*groups, F.col("before_n").alias("n_rows"), (1 / F.col("after_b")).alias("temperature"), F.col("before_loss").alias("loss_before"),
                        F.col("after_loss").alias("loss_after"), F.col("before_error").alias("error_before"), F.col("after_error").alias("error_after"))
