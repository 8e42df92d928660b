"""Probabilities and log-sum-exp added as their own columns.

Spark evaluates higher-order functions without code generation and does not
share subexpressions inside a lambda: an outer expression such as the row
maximum, used inside ``transform``, is recomputed for every element. These
helpers compute each intermediate once per row as a column (the optimizer
keeps such projections apart because they are not cheap), and later steps
refer to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import arrays as A


def with_lse(df: DataFrame, z: str, out: str = "_lse") -> DataFrame:
    """Add the row maximum ``_m`` and ``logsumexp(z)`` as ``out``."""
    return df.withColumn("_m", F.array_max(z)).withColumn(
        out, F.col("_m") + F.log(F.aggregate(F.col(z), F.lit(0.0),
                                             lambda acc, v: acc + F.exp(v - F.col("_m")))))


def with_softmax(df: DataFrame, z: str, out: str, lse: str = "_lse") -> DataFrame:
    """Add ``softmax(z)`` from a log-sum-exp column."""
    staged = df if lse in df.columns else with_lse(df, z, lse)
    return staged.withColumn(out, F.transform(z, lambda v: F.exp(v - F.col(lse))))


def with_tempered_softmax(df: DataFrame, z: str, out: str, t: float,
                          num_iters: int = 5) -> DataFrame:
    """Add the tempered softmax of ``z`` at ``t`` (ordinary softmax at 1)."""
    if t == 1.0:
        return with_softmax(df, z, out).drop("_m", "_lse")
    shifted = df.withColumn("_m", F.array_max(z)) \
        .withColumn("_a", F.transform(z, lambda v: v - F.col("_m")))
    normed = shifted.withColumn("_lam", A.tempered_normaliser(F.col("_a"), t, num_iters))
    return normed.withColumn(out, F.transform("_a", lambda v: A.exp_t(v - F.col("_lam"), t))) \
        .drop("_m", "_a", "_lam")
