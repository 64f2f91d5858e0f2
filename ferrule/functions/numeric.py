"""Numeric Column expressions used by the fitted models and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6


def dot(values: Column, weights: Sequence[float], null_as_zero: bool = False) -> Column:
    """x . w for an array column and a fixed weight vector (model-sized literal)."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    if null_as_zero:
        terms = F.zip_with(values, w, lambda x, y: F.coalesce(x, F.lit(0.0)) * y)
    else:
        terms = F.zip_with(values, w, lambda x, y: x * y)
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def sigmoid(z: Column, eps: float = EPS) -> Column:
    """Logistic function clipped to [eps, 1 - eps]; NULL stays NULL."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    )


def clip_probability(p: Column, eps: float = EPS) -> Column:
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    )


def threshold(p: Column, t: float = 0.5) -> Column:
    """Probability to a 0/1 label; exactly ``t`` gives 0. NULL stays NULL."""
    return (p > F.lit(t)).cast("int")


def binary_log_loss(p: Column, y: Column, eps: float = EPS) -> Column:
    """Per-row -y ln p - (1-y) ln(1-p) with p clipped to [eps, 1-eps]."""
    q = clip_probability(p, eps)
    return -(y * F.log(q) + (F.lit(1) - y) * F.log(F.lit(1.0) - q))


def log_sum_exp(scores: Column) -> Column:
    m = F.array_max(scores)
    return m + F.log(F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.exp(s - m)))


def softmax(scores: Column) -> Column:
    """Scores to class probabilities, stable against large scores."""
    lse = log_sum_exp(scores)
    return F.transform(scores, lambda s: F.exp(s - lse))


def argmax(scores: Column) -> Column:
    """Zero-based index of the largest score; the first of equal scores wins."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def categorical_log_loss(scores: Column, label: Column) -> Column:
    """Per-row log(sum_c e^{s_c}) - s_label."""
    return log_sum_exp(scores) - F.get(scores, label)


def one_hot(label: Column, n: int) -> Column:
    """Class index to an n-long 0/1 integer vector; out-of-range labels give NULL."""
    return F.when(
        (label >= 0) & (label < n),
        F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.when(i == label, 1).otherwise(0)),
    )
