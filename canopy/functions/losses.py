"""Per-row loss expressions over a logit array ``z`` and a label or target.

Each function assumes the row is usable (see ``arrays.usable``); the
operators wrap them in ``when(usable(...))`` so that bad rows give null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.functions.arrays import col, exp_t, log_t, logsumexp, softmax, tempered_softmax

LOSS_NAMES = ("CE", "Label", "SCE", "BTLL")


def cross_entropy(z, y, lse=None) -> Column:
    """``logsumexp(z) - z[y]``, that is ``-ln softmax(z)[y]``."""
    z = col(z)
    lse = logsumexp(z) if lse is None else col(lse)
    return lse - F.get(z, col(y))


def label_smoothing(z, y, eps: float, n_classes: int, lse=None) -> Column:
    """``-sum q ln softmax(z)`` with ``q[y] = 1 - eps`` and ``eps/(C-1)``
    elsewhere. The smoothing is spread over the other classes, not all C."""
    if not 0.0 <= eps < 1.0:
        raise ValueError("smoothing must be in [0, 1)")
    z = col(z)
    y = col(y)
    lse = logsumexp(z) if lse is None else col(lse)
    off = eps / (n_classes - 1)
    total = F.aggregate(z, F.lit(0.0), lambda acc, v: acc + v)
    zy = F.get(z, y)
    # -sum_j q_j (z_j - lse) = lse - (1-eps) z_y - off * (sum_j z_j - z_y)
    return lse - F.lit(1.0 - eps) * zy - F.lit(off) * (total - zy)


def symmetric_cross_entropy(z, y, alpha: float = 1.0, beta: float = 1.0, lse=None,
                            p=None) -> Column:
    """``alpha * CE + beta * ln(1e4) * sum_{j != y} max(p_j, 1e-7)``.

    The reverse term is the cross-entropy of the clamped softmax against a
    one-hot target clamped at 1e-4. ``p`` may be a precomputed softmax column.
    """
    z = col(z)
    y = col(y)
    p = softmax(z) if p is None else col(p)
    reverse = F.aggregate(
        F.filter(F.arrays_zip(p.alias("p"), F.sequence(F.lit(0), F.size(z) - 1).alias("j")),
                 lambda e: e["j"] != y),
        F.lit(0.0),
        lambda acc, e: acc + F.greatest(e["p"], F.lit(1e-7)))
    return F.lit(alpha) * cross_entropy(z, y, lse) + F.lit(beta * math.log(1e4)) * reverse


def one_hot(y, n_classes: int) -> Column:
    """One-hot target array of ``n_classes`` doubles for label ``y``."""
    return F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)),
                       lambda j: F.when(j == col(y), F.lit(1.0)).otherwise(F.lit(0.0)))


def check_temperatures(t1: float, t2: float) -> None:
    """Reject temperatures the bi-tempered loss cannot use."""
    if not 0.0 <= t1 <= 1.0:
        raise ValueError("t1 must be in [0, 1]")
    if t2 <= 0.0:
        raise ValueError("t2 must be positive")
    if t1 == 1.0 and t2 < 1.0:
        raise ValueError("t1 = 1 with t2 < 1 takes the log of zero")


def bi_tempered(z, q, t1: float, t2: float, eps: float = 0.0, num_iters: int = 5,
                n_classes: int | None = None, p=None) -> Column:
    """Bi-tempered logistic loss of logits ``z`` against target distribution ``q``.

    ``sum_j [q log_t1(q + 1e-10) - q log_t1(p) + (p^(2-t1) - q^(2-t1)) / (2-t1)]``
    with ``p`` the tempered softmax at ``t2``. With ``eps > 0`` the target is
    first smoothed to ``(1 - eps C/(C-1)) q + eps/(C-1)``. At ``t1 = t2 = 1``
    ``ln p`` comes from the shifted logits so it cannot underflow. ``p`` may
    be a precomputed column holding the tempered softmax of ``z`` at ``t2``.
    """
    check_temperatures(t1, t2)
    z = col(z)
    q = col(q)
    if eps > 0.0:
        if n_classes is None:
            raise ValueError("smoothing needs the class count")
        c = n_classes
        q = F.transform(q, lambda v: F.lit(1.0 - eps * c / (c - 1)) * v + F.lit(eps / (c - 1)))
    if t1 == 1.0 and t2 == 1.0:
        lse = logsumexp(z)
        logp = F.transform(z, lambda v: v - lse)
        p = F.transform(logp, F.exp)
    else:
        p = tempered_softmax(z, t2, num_iters) if p is None else col(p)
        logp = None
    pairs = F.arrays_zip(p.alias("p"), q.alias("q")) if logp is None else \
        F.arrays_zip(p.alias("p"), q.alias("q"), logp.alias("lp"))

    def term(e):
        pv, qv = e["p"], e["q"]
        lt_p = e["lp"] if logp is not None else log_t(pv, t1)
        return (qv * log_t(qv + F.lit(1e-10), t1) - qv * lt_p
                + (F.pow(pv, F.lit(2.0 - t1)) - F.pow(qv, F.lit(2.0 - t1))) / F.lit(2.0 - t1))

    return F.aggregate(pairs, F.lit(0.0), lambda acc, e: acc + term(e))


def bi_tempered_binary(x, target, t1: float, t2: float, eps: float = 0.0,
                       num_iters: int = 5) -> Column:
    """Bi-tempered loss of the two-value row ``[x, 0]`` against ``[target, 1 - target]``."""
    return bi_tempered(F.array(col(x), F.lit(0.0)),
                       F.array(col(target), F.lit(1.0) - col(target)),
                       t1, t2, eps, num_iters, n_classes=2)


def loss_by_name(name, z, y, n_classes: int, eps: float = 0.4, lse=None,
                 t1: float = 0.2, t2: float = 1.0, num_iters: int = 5) -> Column:
    """The per-row loss a training run logs under ``name``; ``name`` may also
    be a function ``(logits, label) -> Column`` supplying a loss of its own."""
    if callable(name):
        return name(col(z), col(y))
    if name == "CE":
        return cross_entropy(z, y, lse)
    if name == "Label":
        return label_smoothing(z, y, eps, n_classes, lse)
    if name == "SCE":
        return symmetric_cross_entropy(z, y, lse=lse)
    if name == "BTLL":
        return bi_tempered(z, one_hot(y, n_classes), t1, t2, 0.0, num_iters)
    raise ValueError(f"unknown loss {name!r}; expected one of {LOSS_NAMES}")


def scheduled(epoch, first: str, second: str | None, threshold: int) -> Column:
    """Loss name column for a two-loss schedule: ``first`` while
    ``epoch < threshold``, then ``second``."""
    if second is None:
        return F.lit(first)
    return F.when(col(epoch) < F.lit(threshold), F.lit(first)).otherwise(F.lit(second))


__all__ = [
    "cross_entropy", "label_smoothing", "symmetric_cross_entropy", "bi_tempered",
    "bi_tempered_binary", "one_hot", "loss_by_name", "scheduled", "exp_t", "log_t",
]
