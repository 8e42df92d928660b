"""Document quality scores from supervised subword embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import annotate
from canopy.llm.subword_model import SubwordModel, sample_labelled, train, training_rows

#: Most labelled documents that training reads. More add little accuracy.
TRAINING_ROWS = 2500

_SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> SubwordModel:
    """Learn ``labels.quality`` (0 or 1) from the texts of ``docs``, joined on ``doc_id``.

    Rows with a null id or label are left out. Where a document is labelled
    more than once, the larger label counts. The sample is chosen among the
    labels first, so only its own texts are gathered.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")))
    sample = sample_labelled(known, "quality", F.col("doc_id"), max_rows, balanced=False)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return train(training_rows(texts, "text", "quality"))


def score_quality(docs: DataFrame, model: SubwordModel, keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns), ``score`` (probability of label 1) and ``predicted``.

    Every row of ``docs`` is scored on its whole text. Null and empty texts
    have no features and get the score of the layer's bias. A model that saw
    no label scores 0.5; one that saw a single label scores that label.
    """
    def score(texts: list[str | None]) -> list[list]:
        if not model.labels:
            found = [0.5] * len(texts)
        elif len(model.labels) == 1:
            found = [float(model.labels[0])] * len(texts)
        else:
            found = model.probabilities(texts)[:, model.labels.index(1)].tolist()
        return [found, [int(s >= 0.5) for s in found]]

    return annotate(docs, keep, ["text"], score, _SCORE)
