"""Positions, seeded orders, splits and batches.

Spark rows have no order, so anything defined "by position" first gets an
explicit, gap-free position. :func:`with_positions` does it without a
single-task global window: a distributed sort on a unique key, a reliable
checkpoint that fixes partition boundaries, per-partition counts, and a
broadcast of the (partition-count sized) offset table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_PID = "_ferrule_pid"
_LOCAL = "_ferrule_local"


def seeded_key(seed: int, *cols: str) -> Column:
    """A reproducible pseudo-random sort key for a seeded shuffle of rows."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def with_positions(df: DataFrame, order_by: Sequence[Column | str], name: str = "position",
                   base: int = 0) -> DataFrame:
    """Add consecutive positions ``base, base+1, ...`` following ``order_by``.

    ``order_by`` must form a unique key (add the row key as a tiebreaker); this
    also keeps a hot leading value from landing in one sort partition.
    The sorted data is checkpointed so that counting and numbering see the
    same partitions even if a task is retried on another executor.
    """
    ordered = df.orderBy(*order_by)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias(_LOCAL),
    ).checkpoint(eager=True)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # one row per sort partition: bounded by the shuffle partition count
    out = tagged.join(F.broadcast(offsets), _PID).withColumn(
        name, F.col("_off") + F.col(_LOCAL) + F.lit(int(base))
    )
    return out.drop(_PID, _LOCAL, "_off")


def head_split(df: DataFrame, order_by: Sequence[Column | str], n_first: int,
               first: str = "train", rest: str = "validation", col: str = "part") -> DataFrame:
    """The first ``n_first`` rows in ``order_by`` get ``first``, the rest ``rest``."""
    pos = with_positions(df, order_by, "_pos")
    return pos.withColumn(
        col, F.when(F.col("_pos") < n_first, F.lit(first)).otherwise(F.lit(rest))
    ).drop("_pos")


def seeded_head_split(df: DataFrame, key: str, seed: int, n_first: int, **kw) -> DataFrame:
    """Shuffle by a seed, then :func:`head_split`."""
    return head_split(df, [seeded_key(seed, key), F.col(key)], n_first, **kw)


def holdout_split(df: DataFrame, key: str, fraction: float = 0.25, seed: int = 0) -> DataFrame:
    """Seeded holdout of exactly round(fraction * n) rows (round half to even)."""
    n = df.count()
    n_hold = int(round(fraction * n))
    pos = with_positions(df, [seeded_key(seed, key), F.col(key)], "_pos")
    return pos.withColumn("holdout", F.col("_pos") < n_hold).drop("_pos")


def k_fold(df: DataFrame, key: str, ratio: float = 0.25, fold: int = 1) -> DataFrame:
    """Contiguous fold by position in ``key`` order: rows [fold*L, (fold+1)*L)
    are held out, L = n * ratio rounded half to even. Rows past the last full
    fold always train."""
    pos = with_positions(df, [F.col(key)], "position")
    n = df.count()
    size = int(round(n * ratio))
    return pos.withColumn(
        "holdout", (F.col("position") >= fold * size) & (F.col("position") < (fold + 1) * size)
    )


def assign_batches(df: DataFrame, key: str | Sequence[str], size: int, seed: int,
                   drop_last: bool) -> DataFrame:
    """Seeded random order, then batch = floor(position / size).

    With ``drop_last`` the incomplete tail batch is left out."""
    keys = [key] if isinstance(key, str) else list(key)
    pos = with_positions(df, [seeded_key(seed, *keys), *[F.col(k) for k in keys]], "_pos")
    out = pos.withColumn("batch", F.floor(F.col("_pos") / size).cast("bigint"))
    if drop_last:
        n = df.count()
        out = out.where(F.col("_pos") < (n // size) * size)
    return out.drop("_pos")
