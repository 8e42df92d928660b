"""Language identification from averaged hashed subword embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import annotate
from canopy.llm.subword_model import SubwordModel, sample_labelled, softmax, train, training_rows

TRAINING_ROWS = 2000
UNKNOWN = "und"
#: Share of wrong answers allowed among the answers that are accepted.
ACCEPTED_ERROR = 0.01
#: Share of right answers that the threshold may reject.
MOST_REJECTED = 0.05
#: Right answers below this quantile of certainty count as unusual.
UNUSUAL = 0.01

_FIELDS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                        T.StructField("accepted", T.BooleanType())])


@dataclass
class LanguageModel:
    model: SubwordModel
    #: Answers less certain than this are rejected.
    threshold: float


def fit_languages(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn ``lang`` from ``text``; rows with a null language or text are left out.

    Languages get equal shares of the sample as far as they have rows. A fifth
    of it is kept from training to calibrate certainty: a temperature makes
    the scores match how often answers are right, and the threshold is the
    least certainty at which accepted answers are wrong in at most
    ``ACCEPTED_ERROR`` of cases, but rejects at most ``MOST_REJECTED`` of the
    right ones. Held-out texts are all in learned languages, so even without
    wrong answers it lies at half the log-odds of an unusual right one: texts in
    no learned language are less certain.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = sample_labelled(known.select("doc_id", "text", "lang"), "lang", F.col("doc_id"), max_rows, balanced=True)
    rows = training_rows(sample, "text", "lang")
    order = np.random.default_rng(3).permutation(len(rows))
    cut = len(rows) // 5
    model = train([rows[i] for i in order[cut:]])
    held = [rows[i] for i in order[:cut] if rows[i][0] in model.labels]
    return LanguageModel(model, calibrate(model, held) if len(model.labels) > 1 else 0.0)


def calibrate(model: SubwordModel, held: list[tuple[object, np.ndarray, np.ndarray]]) -> float:
    """Set the model's temperature and return the rejection threshold."""
    if not held:
        return 0.0
    logits = np.stack([(model.table[u] * c[:, None]).sum(axis=0) / max(c.sum(), 1) + model.bias for _, u, c in held])
    truth = np.array([model.labels.index(r[0]) for r in held])
    at = np.arange(len(held))
    grid = np.geomspace(0.25, 8, 41)
    loss = [-np.log(softmax(logits / t)[at, truth] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    certain = softmax(logits / model.temperature)
    right = certain.argmax(axis=1) == truth
    score = certain.max(axis=1)
    if not right.any():
        return 1.0
    order = np.argsort(-score, kind="stable")
    wrong = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    last = np.flatnonzero(wrong <= ACCEPTED_ERROR)
    threshold = score[order[last[-1]]] if len(last) else 1.0
    unusual, most = np.quantile(score[right], (UNUSUAL, MOST_REJECTED), method="lower")
    half = 1 / (1 + np.sqrt(max(1 - unusual, 1e-12) / unusual))
    return float(np.clip(threshold, min(half, unusual), most))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(docs: DataFrame, fitted: LanguageModel, keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns), ``lang_pred``, ``score`` and ``accepted``.

    A text that is null or has no letter gets ``und`` with score 0 and is not
    accepted, as is every text when no language was learned. Other texts get
    the likeliest language; ``accepted`` is false where the answer is less
    certain than the calibrated threshold.
    """
    def answer(texts: list[str | None]) -> list[list]:
        langs, scores, accepted = [], [], []
        labels = fitted.model.labels
        chance = fitted.model.probabilities(texts) if labels else None
        for i, text in enumerate(texts):
            if chance is None or not has_letter(text):
                langs.append(UNKNOWN)
                scores.append(0.0)
                accepted.append(False)
                continue
            best = int(chance[i].argmax())
            langs.append(labels[best])
            scores.append(float(chance[i, best]))
            accepted.append(scores[-1] >= fitted.threshold)
        return [langs, scores, accepted]

    return annotate(docs, keep, ["text"], answer, _FIELDS)
