"""Shared-covariance Gaussian discriminant (two classes).

Fitting takes two passes over the data: class counts and means by one
grouped aggregation, then per-partition centred Gram matrices (NumPy inside
``mapInPandas``) summed by Spark. The pooled d x d covariance and its
pseudo-inverse are model-sized and handled on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.numeric import dot, sigmoid, threshold


def class_moments(df: DataFrame, features: str, label: str, d: int) -> DataFrame:
    """Count and mean vector per class: columns label, n, mean array<double>."""
    aggs = [F.avg(F.get(F.col(features), k)).alias(f"m{k}") for k in range(d)]
    g = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"), *aggs)
    return g.select("label", "n", F.array(*[F.col(f"m{k}") for k in range(d)]).alias("mean"))


def class_stats(df: DataFrame, features: str, label: str, d: int) -> DataFrame:
    """Count, prior and mean feature vector per class."""
    m = class_moments(df, features, label, d)
    # one row per class, so the unpartitioned window is tiny
    total = F.sum("n").over(Window.partitionBy())
    return m.select("label", "n", (F.col("n") / total).alias("prior"), "mean")


def _scatter_fn(means: dict[int, np.ndarray], d: int):
    def scatter(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            y = pdf["label"].to_numpy()
            for c in np.unique(y):
                dc = x[y == c] - means[int(c)]
                g = dc.T @ dc
                acc[int(c)] = acc.get(int(c), 0) + g
        for c, g in acc.items():
            yield pd.DataFrame({"label": c, "i": np.arange(d, dtype=np.int32), "row": list(g)})

    return scatter


def class_scatter(df: DataFrame, features: str, label: str, moments: DataFrame, d: int) -> DataFrame:
    """Within-class sums of centred outer products: label, i, j, s.

    Each task reduces its rows to one d x d matrix per class; Spark sums the
    per-task rows (d per class) with a vector-sum aggregate."""
    mrows = moments.select("label", "mean").collect()
    means = {int(r["label"]): np.asarray(r["mean"], dtype=np.float64) for r in mrows}
    data = df.select(F.col(label).cast("int").alias("label"), F.col(features).alias("features"))
    partial = data.mapInPandas(_scatter_fn(means, d), "label int, i int, row array<double>")
    summed = partial.groupBy("label", "i").agg(
        Summarizer.sum(array_to_vector("row")).alias("s")
    )
    return summed.select(
        "label", "i", F.posexplode(vector_to_array("s")).alias("j", "s")
    ).withColumn("j", F.col("j").cast("int"))


def class_covariance(df: DataFrame, features: str, label: str, d: int,
                     moments: DataFrame | None = None) -> DataFrame:
    """Population covariance within each class: label, i, j, cov."""
    m = moments if moments is not None else class_moments(df, features, label, d)
    scatter = class_scatter(df, features, label, m, d)
    return scatter.join(F.broadcast(m.select("label", "n")), "label").select(
        "label", "i", "j", (F.col("s") / F.col("n")).alias("cov")
    )


def pooled_covariance(cov: DataFrame, moments: DataFrame) -> DataFrame:
    """(sum_c n_c * cov_c) / n, one row per (i, j)."""
    j = cov.join(F.broadcast(moments.select("label", "n")), "label")
    return j.groupBy("i", "j").agg(
        (F.sum(F.col("n") * F.col("cov")) / F.sum("n")).alias("cov")
    )


@dataclass
class GaussianDiscriminant:
    w: list[float]
    b: float

    def logit(self, features: Column) -> Column:
        return dot(features, self.w) + F.lit(self.b)

    def probability(self, features: Column) -> Column:
        return sigmoid(self.logit(features))

    def label(self, features: Column) -> Column:
        return threshold(self.probability(features))

    def parameters(self, spark: SparkSession) -> DataFrame:
        rows = [("w", i, float(v)) for i, v in enumerate(self.w)] + [("b", None, float(self.b))]
        return spark.createDataFrame(rows, "term string, index int, value double")


def discriminant(n: np.ndarray, mean: np.ndarray, pooled: np.ndarray, rcond: float = 1e-10) -> GaussianDiscriminant:
    """From the counts and means of classes 0 and 1 and their pooled covariance:
    w = P(mu1 - mu0), b = -mu1'P mu1/2 + mu0'P mu0/2 + ln(n1/n0), P = pinv(pooled)."""
    p = np.linalg.pinv(pooled, rcond=rcond, hermitian=True)
    w = p @ (mean[1] - mean[0])
    b = -0.5 * mean[1] @ p @ mean[1] + 0.5 * mean[0] @ p @ mean[0] + np.log(n[1] / n[0])
    return GaussianDiscriminant([float(x) for x in w], float(b))


def fit_gaussian(df: DataFrame, features: str, label: str, d: int, rcond: float = 1e-10) -> GaussianDiscriminant:
    """The discriminant of labelled rows; two passes over them."""
    moments = class_moments(df, features, label, d).persist()
    try:
        cov = class_covariance(df, features, label, d, moments)
        pooled = pooled_covariance(cov, moments).collect()
        m = {int(r["label"]): (int(r["n"]), np.asarray(r["mean"], dtype=np.float64)) for r in moments.collect()}
    finally:
        moments.unpersist()
    if set(m) != {0, 1}:
        raise ValueError(f"need both classes 0 and 1, got {sorted(m)}")
    sigma = np.zeros((d, d))
    for r in pooled:
        sigma[r["i"], r["j"]] = r["cov"]
    return discriminant(*(np.array([m[c][i] for c in (0, 1)]) for i in (0, 1)), sigma, rcond)


@dataclass
class Moments:
    """Counts, sums and sums of outer products of classes 0 and 1. Moments of disjoint sets add up."""

    n: np.ndarray
    total: np.ndarray
    outer: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n + other.n, self.total + other.total, self.outer + other.outer)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.n - other.n, self.total - other.total, self.outer - other.outer)

    def only(self, keep: np.ndarray) -> Moments:
        """Those of some of the features."""
        return Moments(self.n, self.total[:, keep], self.outer[:, keep][:, :, keep])

    def spread(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and population deviation of each feature over both classes."""
        mean = self.total.sum(axis=0) / self.n.sum()
        return mean, np.sqrt(np.clip(np.diagonal(self.outer.sum(axis=0)) / self.n.sum() - mean**2, 0, None))

    def fit(self, shift: np.ndarray, scale: np.ndarray) -> GaussianDiscriminant:
        """The discriminant of the features (x - shift) * scale."""
        mean = self.total / self.n[:, None]
        within = self.outer.sum(axis=0) - mean.T @ (self.n[:, None] * mean)
        return discriminant(self.n, (mean - shift) * scale, within / self.n.sum() * np.outer(scale, scale))


def fold_moments(df: DataFrame, features: str, label: str, fold: str, folds: int, centre: np.ndarray) -> list[Moments]:
    """Moments of features - centre in each fold (0 to folds - 1; -1 for rows of none, which come last).

    One scan: each task adds up a matrix for each fold and class. A centre near the means keeps
    the sums exact enough."""
    d = len(centre)

    def scan(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for pdf in batches:
            for (k, c), own in pdf.groupby(["fold", "label"])["features"]:
                x = np.column_stack((np.ones(len(own)), np.stack(own.to_numpy()) - centre))
                sums[k, c] = sums.get((k, c), 0) + x.T @ x
        for (k, c), s in sums.items():
            yield pd.DataFrame({"fold": k, "label": c, "i": np.arange(d + 1), "row": list(s)})

    rows = df.select(F.col(fold).cast("int").alias("fold"), F.col(label).cast("int").alias("label"), F.col(features).alias("features"))
    parts = rows.mapInPandas(scan, "fold int, label int, i int, row array<double>")
    out = np.zeros((folds + 1, 2, d + 1, d + 1))
    for r in parts.groupBy("fold", "label", "i").agg(Summarizer.sum(array_to_vector("row")).alias("row")).collect():
        out[r["fold"], r["label"], r["i"]] = r["row"].toArray()
    return [Moments(np.rint(x[:, 0, 0]), x[:, 0, 1:], x[:, 1:, 1:]) for x in out]
