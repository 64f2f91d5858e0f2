"""An image encoder learned from the images: principal components of square patches.

An image's difference from the mean image is cut into patches, and each patch is described by
its coefficients on a few orthonormal patterns, shared by all places. Decoding adds the patterns
up again. A projection never adds to the difference, so decoded images are at least as close as
the mean image, also for images that the encoder never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SIDE = 8
PATTERNS = 24


def cut(images: np.ndarray, shape: tuple[int, int, int], side: int) -> np.ndarray:
    """N flat channel-first images as N x patches x (channels * side * side)."""
    c, h, w = shape
    x = images.reshape(-1, c, h // side, side, w // side, side)
    return x.transpose(0, 2, 4, 1, 3, 5).reshape(len(images), -1, c * side * side)


def join(patches: np.ndarray, shape: tuple[int, int, int], side: int) -> np.ndarray:
    """The images that cut() took apart."""
    c, h, w = shape
    x = patches.reshape(-1, h // side, w // side, c, side, side)
    return x.transpose(0, 3, 1, 4, 2, 5).reshape(len(patches), -1)


@dataclass
class PatchEncoder:
    shape: tuple[int, int, int]
    side: int
    mean: np.ndarray
    patterns: np.ndarray

    def encode(self, values: Column) -> Column:
        """Struct of latent, error and baseline_error: the code, and the mean squared errors of
        the decoded image and of the mean image.

        Every image is multiplied on its own, so its code doesn't depend on its neighbours in a batch."""
        shape, side, mean, patterns = self.shape, self.side, self.mean, self.patterns

        @F.pandas_udf("latent array<double>, error double, baseline_error double")
        def run(v: pd.Series) -> pd.DataFrame:
            if v.empty:
                return pd.DataFrame({"latent": [], "error": [], "baseline_error": []})
            x = np.stack(v.to_numpy()).astype(np.float64)
            codes = np.matmul(cut(x - mean, shape, side), patterns.T)
            decoded = mean + join(np.matmul(codes, patterns), shape, side)
            return pd.DataFrame({
                "latent": list(codes.reshape(len(x), -1)), "error": ((decoded - x) ** 2).mean(axis=1), "baseline_error": ((mean - x) ** 2).mean(axis=1),
            })

        return run(values)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [("size", 0, [float(v) for v in (*self.shape, self.side)]), ("mean", 0, self.mean.tolist())]
        rows += [("pattern", i, p.tolist()) for i, p in enumerate(self.patterns)]
        spark.createDataFrame(rows, "part string, place int, numbers array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load_encoder(spark: SparkSession, path: str) -> PatchEncoder:
    rows = sorted(spark.read.parquet(path).collect())
    parts = {name: np.array([r.numbers for r in rows if r.part == name]) for name in ("size", "mean", "pattern")}
    *shape, side = (int(v) for v in parts["size"][0])
    return PatchEncoder(tuple(shape), side, parts["mean"][0], parts["pattern"])


def fit_encoder(images: DataFrame, values: str, shape: tuple[int, int, int], side: int = SIDE, patterns: int = PATTERNS) -> PatchEncoder:
    """Learn mean and patterns in one scan of channel-first tensors in [-1, 1] that stem from bytes.

    Each task adds up, for each place of a patch, the products of its bytes. These are whole numbers,
    and Spark's sums are rounded back to them, so up to about 10^8 images the result doesn't depend on
    how rows are spread over tasks.
    Without images, the mean is 0 and the patterns are single pixels."""
    c, h, w = shape
    places, d = (h // side) * (w // side), c * side * side

    def scan(batches):
        sums = np.zeros((places, d + 1, d + 1))
        for rows in batches:
            if len(rows):
                x = cut(np.rint((np.stack(rows["x"].to_numpy()).astype(np.float64) + 1) * 127.5), shape, side)
                x = np.concatenate([np.ones((*x.shape[:2], 1)), x], axis=2).transpose(1, 0, 2)
                sums += np.matmul(x.transpose(0, 2, 1), x)
        if sums[0, 0, 0]:
            for place, rows in enumerate(sums):
                yield pd.DataFrame({"place": place, "i": np.arange(d + 1), "row": list(rows)})

    parts = images.select(F.col(values).alias("x")).mapInPandas(scan, "place int, i int, row array<double>")
    total = np.zeros((places, d + 1, d + 1))
    for r in parts.groupBy("place", "i").agg(Summarizer.sum(array_to_vector("row")).alias("row")).toLocalIterator():
        total[r["place"], r["i"]] = np.rint(r["row"].toArray())
    n = max(total[0, 0, 0], 1.0)
    means = total[:, 0, 1:] / n
    spread = total[:, 1:, 1:].sum(axis=0) / n - means.T @ means
    found = np.linalg.eigh(spread)[1][:, ::-1].T[:patterns]
    found = found * np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]
    mean = join(means[None], shape, side)[0] / 127.5 - 1 if total[0, 0, 0] else np.zeros(c * h * w)
    return PatchEncoder(shape, side, mean, found)
