"""Word vectors from shared contexts.

Pairs of words a few places apart are counted once, in a grouped sum over all texts. The passes read
only these counts, which grow far slower than the texts. A word's row holds by how much more often
than by chance it stands near each other word (positive pointwise mutual information). Each pass
multiplies the rows by the vectors of the pass before, so that they turn towards the table's leading
singular vectors. Words with like contexts get like vectors.

The vectors, one per word of the vocabulary, pass through the driver once a pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.operators.vocab import token_ids_udf


def neighbour_counts(texts: DataFrame, tokens: str, window: int) -> DataFrame:
    """(a, b, n) with a <= b: how often two words stand up to ``window`` places apart, where
    neighbours count ``window`` times and words at that distance once. Words are strings or ids.

    Each task counts the pairs of a batch of texts at once, so that only these sums are grouped by word."""
    kind = texts.schema[tokens].dataType.elementType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat = lists.flatten().dictionary_encode()
            order = pc.sort_indices(flat.dictionary)
            words, place = flat.dictionary.take(order), np.argsort(order.to_numpy())
            ids = place[flat.indices.to_numpy()]
            text = np.repeat(np.arange(len(lists)), pc.fill_null(lists.value_lengths(), 0).to_numpy())
            keys, weights = [], []
            for d in range(1, window + 1):
                x, y = ids[:-d], ids[d:]
                inside = text[:-d] == text[d:]
                keys.append((np.minimum(x, y) * len(words) + np.maximum(x, y))[inside])
                weights.append(np.full(len(keys[-1]), window + 1 - d))
            found, at = np.unique(np.concatenate(keys), return_inverse=True)
            if len(found):
                n = np.bincount(at, np.concatenate(weights)).astype(np.int64)
                first, second = np.divmod(found, len(words))
                yield pa.RecordBatch.from_arrays([words.take(pa.array(first)), words.take(pa.array(second)), pa.array(n)], ["a", "b", "n"])

    return texts.select(tokens).mapInArrow(count, f"a {kind}, b {kind}, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def association_rows(counts: DataFrame) -> DataFrame:
    """(token_id, near, weight): for each word the ids of those that stand near it more often than
    by chance, and the logarithm of how much more often. ``counts`` has the ids a and b, and n."""
    both = counts.select(F.col("a").alias("i"), F.col("b").alias("j"), F.when(F.col("a") == F.col("b"), 2 * F.col("n")).otherwise(F.col("n")).alias("n")).unionByName(
        counts.where(F.col("a") != F.col("b")).select(F.col("b").alias("i"), F.col("a").alias("j"), "n"))
    totals = both.groupBy("i").agg(F.sum("n").alias("t"))
    everything = totals.agg(F.sum("t")).first()[0] or 0
    joined = both.join(totals.withColumnRenamed("t", "ti"), "i").join(totals.select(F.col("i").alias("j"), F.col("t").alias("tj")), "j")
    weight = F.log(F.col("n") * F.lit(float(everything)) / F.col("ti") / F.col("tj"))
    listed = joined.select("i", "j", weight.cast("float").alias("w")).where(F.col("w") > 0).groupBy("i").agg(
        F.array_sort(F.collect_list(F.struct("j", "w"))).alias("s"))
    # a few megabytes would otherwise end in one partition, and each pass in one task
    spread = listed.repartition(counts.sparkSession.sparkContext.defaultParallelism, "i")
    return spread.select(F.col("i").alias("token_id"), F.col("s.j").alias("near"), F.col("s.w").alias("weight"))


def _multiplied(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """The table of ``rows`` times ``vectors``; the product is computed where the rows are."""
    shared = rows.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                out = np.stack([w @ shared.value[near] for near, w in zip(b["near"], b["weight"])])
                yield pd.DataFrame({"ids": [b["token_id"].to_numpy(np.int64).tobytes()], "product": [out.astype(np.float32).tobytes()]})

    out = np.zeros(vectors.shape)
    for r in rows.mapInPandas(multiply, "ids binary, product binary").collect():
        out[np.frombuffer(r["ids"], np.int64)] = np.frombuffer(r["product"], np.float32).reshape(-1, vectors.shape[1])
    shared.destroy()
    return out


def orthonormal(a: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span those of ``a``, by products of the whole table, which are far faster
    than column after column. The second round takes out the rounding errors of the first.
    Only a table whose columns depend on each other is left to the slow way."""
    try:
        q = a
        for _ in range(2):
            q = q @ np.linalg.inv(np.linalg.cholesky(q.T @ q)).T
        if np.abs(q.T @ q - np.eye(q.shape[1])).max(initial=0) < 1e-9:
            return q
    except np.linalg.LinAlgError:
        pass
    return np.linalg.qr(a)[0]


def learn_word_vectors(texts: DataFrame, tokens: str, words: DataFrame, size: int, window: int, passes: int, seed: int = 0) -> DataFrame:
    """(token_id, vector) with ``size`` numbers for each of ``words`` (token, and token_id from 0 on).

    The mean squared length of the vectors is 1. Words that never stand near another one get a
    seeded random vector."""
    spark, n = texts.sparkSession, words.count()
    rng = np.random.RandomState(seed)
    vectors = rng.normal(size=(n, min(n, size)))
    ids = texts.select(token_ids_udf(words, -1)(tokens).alias("ids"))
    # written out, since the rows below use the counts several times; -1 stands for words outside the vocabulary
    rows = association_rows(neighbour_counts(ids, "ids", window).where("a >= 0").checkpoint()).persist()
    for _ in range(passes if n else 0):
        vectors = _multiplied(rows, orthonormal(vectors))
    rows.unpersist()
    left, strength, _ = np.linalg.svd(vectors, full_matrices=False)
    found = np.zeros((n, size))
    found[:, : left.shape[1]] = left * np.sqrt(strength)
    alone = ~vectors.any(axis=1)
    found /= np.sqrt((found**2).sum() / max(1, (~alone).sum())) or 1.0
    found[alone] = rng.normal(size=(alone.sum(), size)) / np.sqrt(size)
    numbers = pa.array(found.astype(np.float32).ravel())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * size), numbers)
    return spark.createDataFrame(pa.table({"token_id": pa.array(np.arange(n, dtype=np.int32)), "vector": lists}))
