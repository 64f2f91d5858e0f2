"""Linear next-hour forecaster over flattened sensor windows.

The fit is ridge least squares by the normal equations (MLlib
``LinearRegression(solver="normal")``): one distributed pass builds the
163 x 163 Gram matrix, and the driver solves it. The intercept is not
penalised. Scoring is a built-in dot product with the saved weights, with a
NULL reading counted as 0.

Jobs that need many fits over overlapping rows add up :func:`window_moments`
instead: moments of disjoint sets of windows add up, and :class:`WindowMoments`
gives the same fit and its squared errors without another pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.numeric import dot
from ferrule.functions.readings import FEATURES
from ferrule.operators.sheets import WINDOW

DEFAULT_L2 = 1e-3


@dataclass
class Forecaster:
    intercept: float
    weights: list[float]

    def predict(self, features: Column) -> Column:
        return F.lit(self.intercept) + dot(features, self.weights, null_as_zero=True)

    def terms(self, spark: SparkSession) -> DataFrame:
        """One row per model term: the intercept, then (feature, lag) weights. They go as an Arrow table, which takes no Python worker."""
        rows = [("intercept", None, float(self.intercept))]
        for f, name in enumerate(FEATURES):
            for k in range(WINDOW):
                rows.append((name, WINDOW - k, float(self.weights[WINDOW * f + k])))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.float64()))]
        return spark.createDataFrame(pa.table(columns, ["term", "lag", "weight"]))


def fit_forecaster(windows: DataFrame, l2: float = DEFAULT_L2) -> LinearRegressionModel:
    """Fit label ~ b + w.features over all windows (features must be non-NULL)."""
    data = windows.select(array_to_vector("features").alias("x"), F.col("label"))
    lr = LinearRegression(
        featuresCol="x",
        labelCol="label",
        solver="normal",
        regParam=l2,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    )
    return lr.fit(data)


def save_forecaster(model: LinearRegressionModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_forecaster(path: str) -> Forecaster:
    m = LinearRegressionModel.load(path)
    return Forecaster(float(m.intercept), [float(x) for x in m.coefficients.toArray()])


def as_forecaster(model: LinearRegressionModel) -> Forecaster:
    return Forecaster(float(model.intercept), [float(x) for x in model.coefficients.toArray()])


@dataclass
class WindowMoments:
    """Sums of the products of 1, the features and the label over a set of windows."""

    products: np.ndarray

    def __add__(self, other: WindowMoments) -> WindowMoments:
        return WindowMoments(self.products + other.products)

    @property
    def n(self) -> int:
        return round(self.products[0, 0])

    def fit(self, l2: float = DEFAULT_L2) -> Forecaster:
        """The model that fit_forecaster finds: the penalty counts on features and labels scaled to deviation 1."""
        mean = self.products[0] / self.n
        spread = self.products / self.n - np.outer(mean, mean)
        variance = np.diagonal(spread)
        varies = variance > 1e-12 * np.diagonal(self.products) / self.n
        weights = np.zeros(len(mean) - 2)
        if varies[-1]:
            used = np.flatnonzero(varies[1:-1]) + 1
            deviation = np.sqrt(np.clip(variance, 0, None))
            scaled = spread[np.ix_(used, used)] / np.outer(deviation[used], deviation[used]) + l2 / deviation[-1] * np.eye(len(used))
            weights[used - 1] = np.linalg.solve(scaled, spread[used, -1] / deviation[used]) / deviation[used]
        return Forecaster(float(mean[-1] - weights @ mean[1:-1]), weights.tolist())

    def mean_squared_error(self, model: Forecaster) -> float:
        """Mean squared error of a model on these windows."""
        miss = np.array([-model.intercept, *(-w for w in model.weights), 1.0])
        return max(0.0, float(miss @ self.products @ miss) / self.n)


def repeat_reading(index: int, size: int) -> Forecaster:
    """The model that repeats one of its features."""
    return Forecaster(0.0, [float(i == index) for i in range(size)])


def window_moments(windows: DataFrame) -> dict[tuple[int, int], WindowMoments]:
    """Moments for each (place in labels, group), from one scan.

    windows has features (array<double>) and two arrays of equal length: labels, and groups with
    the number of the set that the pair of window and label belongs to. Pairs with a NULL label
    don't count. Each task adds up one matrix for each place and group that it meets."""

    def scan(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for rows in batches:
            if rows.empty:
                continue
            x, y = np.stack(rows["features"].to_numpy()), np.stack(rows["labels"].to_numpy()).astype(np.float64)
            groups, known = np.stack(rows["groups"].to_numpy()), ~np.isnan(y)
            for place in range(y.shape[1]):
                for group in np.unique(groups[known[:, place], place]):
                    chosen = known[:, place] & (groups[:, place] == group)
                    z = np.column_stack((np.ones(chosen.sum()), x[chosen], y[chosen, place]))
                    sums[place, group] = sums.get((place, group), 0) + z.T @ z
        for (place, group), s in sums.items():
            yield pd.DataFrame({"place": place, "grp": group, "i": np.arange(len(s)), "row": list(s)})

    parts = windows.select("features", "labels", "groups").mapInPandas(scan, "place int, grp int, i int, row array<double>")
    found: dict[tuple[int, int], dict[int, np.ndarray]] = {}
    for r in parts.groupBy("place", "grp", "i").agg(Summarizer.sum(array_to_vector("row")).alias("row")).toLocalIterator():
        found.setdefault((r["place"], r["grp"]), {})[r["i"]] = r["row"].toArray()
    return {key: WindowMoments(np.stack([rows[i] for i in range(len(rows))])) for key, rows in found.items()}
