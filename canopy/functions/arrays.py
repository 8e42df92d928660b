"""Column expressions over logit and score arrays.

Everything here builds Spark SQL expressions (higher-order array functions),
so it runs inside the JVM with no Python worker. Solver iterations run inside
``aggregate`` over ``array_repeat(0, n)`` so the expression does not grow
with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    """A column for a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def is_finite(v: Column) -> Column:
    """True for a number that is not null, NaN or infinite."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(INF))


def usable(z, size: int | None = None) -> Column:
    """True when array ``z`` is not null, optionally of length ``size``,
    and every element is finite."""
    z = col(z)
    cond = z.isNotNull() & F.forall(z, is_finite)
    if size is not None:
        cond = cond & (F.size(z) == F.lit(size))
    else:
        cond = cond & (F.size(z) > F.lit(0))
    return F.coalesce(cond, F.lit(False))


def argmax(z) -> Column:
    """0-based index of the largest element, the first one winning ties.

    Callers guard with :func:`usable`; NaN would otherwise win ``array_max``.
    """
    z = col(z)
    return (F.array_position(z, F.array_max(z)) - F.lit(1)).cast("int")


def guarded_argmax(z, size: int | None = None) -> Column:
    """Argmax, or null when the array is null, empty or not all finite."""
    return F.when(usable(z, size), argmax(z))


def logsumexp(z, m=None) -> Column:
    """``m + ln(sum(exp(z - m)))`` with ``m`` the row maximum, so that large
    logits cannot overflow."""
    z = col(z)
    m = F.array_max(z) if m is None else col(m)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))


def softmax(z, m=None) -> Column:
    """Ordinary softmax, shifted by the row maximum."""
    z = col(z)
    m = F.array_max(z) if m is None else col(m)
    total = F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - m))
    return F.transform(z, lambda v: F.exp(v - m) / total)


def sigmoid(v: Column) -> Column:
    """Logistic function that does not overflow for large ``|v|``."""
    return F.when(v >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-v))).otherwise(
        F.exp(v) / (F.lit(1.0) + F.exp(v)))


def sigmoid_array(z) -> Column:
    """Element-wise logistic of an array column."""
    return F.transform(col(z), sigmoid)


def log_t(u: Column, t: float) -> Column:
    """Tempered logarithm ``(u^(1-t) - 1) / (1-t)``; ``ln`` at ``t = 1``."""
    if t == 1.0:
        return F.log(u)
    return (F.pow(u, F.lit(1.0 - t)) - F.lit(1.0)) / F.lit(1.0 - t)


def exp_t(u: Column, t: float) -> Column:
    """Tempered exponential ``max(0, 1 + (1-t) u)^(1/(1-t))``; ``exp`` at ``t = 1``."""
    if t == 1.0:
        return F.exp(u)
    base = F.lit(1.0) + F.lit(1.0 - t) * u
    return F.pow(F.when(base > 0, base).otherwise(F.lit(0.0)), F.lit(1.0 / (1.0 - t)))


def tempered_normaliser(a: Column, t: float, num_iters: int) -> Column:
    """The constant ``lam`` with ``sum(exp_t(a - lam)) ~= 1`` for shifted
    activations ``a`` (largest element 0).

    ``t > 1`` runs the fixed point ``S <- sum exp_t(a * S^(1-t))`` from
    ``S = 1``, ``num_iters + 1`` times, then ``lam = -log_t(1/S)``.
    ``t < 1`` bisects ``num_iters`` times on ``[0, -log_t(1/d)]`` where ``d``
    counts the entries above ``-1/(1-t)``; ``lam`` is the last midpoint.
    """
    if t > 1.0:
        steps = F.array_repeat(F.lit(0), num_iters + 1)
        s_final = F.aggregate(
            steps, F.lit(1.0),
            lambda s, _: F.aggregate(
                a, F.lit(0.0),
                lambda acc, v: acc + exp_t(v * F.pow(s, F.lit(1.0 - t)), t)))
        return -log_t(F.lit(1.0) / s_final, t)
    if t < 1.0:
        d = F.size(F.filter(a, lambda v: v > F.lit(-1.0 / (1.0 - t))))
        upper = -log_t(F.lit(1.0) / d.cast("double"), t)
        start = F.struct(F.lit(0.0).alias("lo"), upper.alias("hi"))

        def step(acc, _):
            mid = (acc["lo"] + acc["hi"]) / F.lit(2.0)
            total = F.aggregate(a, F.lit(0.0), lambda s, v: s + exp_t(v - mid, t))
            return F.when(total < F.lit(1.0), F.struct(acc["lo"].alias("lo"), mid.alias("hi"))) \
                .otherwise(F.struct(mid.alias("lo"), acc["hi"].alias("hi")))

        final = F.aggregate(F.array_repeat(F.lit(0), num_iters), start, step)
        return (final["lo"] + final["hi"]) / F.lit(2.0)
    raise ValueError("t = 1 needs no normaliser")


def tempered_softmax(z, t: float, num_iters: int = 5, m=None) -> Column:
    """Tempered softmax at temperature ``t``; ordinary softmax at ``t = 1``.

    The result is not renormalised, so at ``t < 1`` a row may sum to slightly
    more or less than 1 after a few bisection steps.
    """
    if t <= 0:
        raise ValueError("temperature must be positive")
    z = col(z)
    if t == 1.0:
        return softmax(z, m)
    m = F.array_max(z) if m is None else col(m)
    a = F.transform(z, lambda v: v - m)
    lam = tempered_normaliser(a, t, num_iters)
    return F.transform(a, lambda v: exp_t(v - lam, t))


def tempered_sigmoid(x: Column, t: float, num_iters: int = 5) -> Column:
    """Element 0 of the tempered softmax of ``[x, 0]``."""
    return F.get(tempered_softmax(F.array(x, F.lit(0.0)), t, num_iters), 0)


def shuffle_key(seed: int, c) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<value>'``: a repeatable sort key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(c).cast("string")))
