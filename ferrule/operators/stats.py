"""Column statistics and standardisation.

Statistics are one aggregation pass; the resulting means and deviations are
model-sized (one pair per column) and are applied as literals, so scaling is a
narrow projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ColumnStats:
    """Mean and population standard deviation per column."""

    mean: dict[str, float]
    std: dict[str, float]

    def zscore(self, c: str, col: Column | None = None) -> Column:
        """(x - mean) / std, 0 when std is 0; NULL stays NULL."""
        x = F.col(c) if col is None else col
        m, s = self.mean[c], self.std[c]
        if s is None or s == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(m)) / F.lit(s)

    def to_rows(self) -> list[tuple[str, float, float]]:
        return [(c, self.mean[c], self.std[c]) for c in self.mean]


def column_stats(df: DataFrame, cols: Sequence[str]) -> ColumnStats:
    """Mean and population deviation of each column over its non-NULL values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return ColumnStats(
        {c: row[f"m_{c}"] for c in cols},
        {c: (row[f"s_{c}"] if row[f"s_{c}"] is not None else 0.0) for c in cols},
    )


def standardize(df: DataFrame, cols: Sequence[str], stats: ColumnStats | None = None,
                prefix: str | None = None) -> DataFrame:
    """Population z-scores of ``cols``; with ``stats=None`` a table is scaled by its
    own statistics. With ``prefix`` new columns are added, otherwise replaced."""
    st = stats or column_stats(df, cols)
    out = df
    for c in cols:
        name = f"{prefix}{c}" if prefix else c
        out = out.withColumn(name, st.zscore(c))
    return out


def vector_stats(df: DataFrame, vec: str, d: int) -> tuple[list[float], list[float]]:
    """Per-index mean and population deviation of an array column of length ``d``."""
    aggs = []
    for k in range(d):
        x = F.get(F.col(vec), k).cast("double")
        aggs += [F.avg(x), F.stddev_pop(x)]
    row = df.agg(*aggs).first()
    means = [row[2 * k] for k in range(d)]
    stds = [row[2 * k + 1] or 0.0 for k in range(d)]
    return means, stds


def standardize_vectors(df: DataFrame, vec: str, out: str, means: Sequence[float],
                        stds: Sequence[float]) -> DataFrame:
    """z_k = (v_k - mean_k) / std_k, or 0 where std_k is 0."""
    m = F.array(*[F.lit(float(x)) for x in means])
    inv = F.array(*[F.lit(0.0 if s == 0 else 1.0 / float(s)) for s in stds])
    centred = F.zip_with(F.col(vec), m, lambda v, mu: v.cast("double") - mu)
    return df.withColumn(out, F.zip_with(centred, inv, lambda c, i: c * i))
