"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Links that one task can handle. A graph below it is solved in one step, whatever the session's partition count.
LINKS_PER_TASK = 500_000


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of some links, and for each the smallest node that it can reach by them."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    label, x, y = np.arange(len(nodes)), ends[: len(a)], ends[len(a) :]
    while (apart := label[x] != label[y]).any():
        x, y = label[x[apart]], label[y[apart]]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return nodes, nodes[label]


def _hung_within_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hang every node on the smallest one that it can reach by the links of its task."""
    links = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if links:
        node, least = least_reachable(*(np.concatenate(x) for x in zip(*links)))
        yield pa.RecordBatch.from_arrays([pa.array(x[node != least]) for x in (node, least)], ["a", "b"])


def _star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the least of them."""
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """node, component (the smallest node it can reach) for every node with a link.

    links has long columns a and b; null ends and links of a node to itself count for
    nothing. Each step first solves what lies within a task, then joins the tasks' results
    through a shuffle and writes them to the checkpoint folder. A graph that fits in one task
    needs a single step; for others the number of steps grows with the logarithm of the
    longest chain.
    """
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = links.agg(F.count("*"), mark).first()
    while before[0]:
        tasks = 1 + before[0] // LINKS_PER_TASK
        links = links.coalesce(tasks).mapInArrow(_hung_within_tasks, "a long, b long")
        if tasks == 1:
            links = links.checkpoint()
            break
        links = _star(links).checkpoint()
        now = links.agg(F.count("*"), mark).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()
