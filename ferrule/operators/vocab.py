"""Vocabulary, token encoding and pooled token vectors.

The vocabulary is a table (token, token_id, count), not a driver-side map, so
it scales with the corpus. Lookups join against it: a broadcast hash join when
its measured size is below a bound, otherwise a shuffle join whose skewed
(hot-token) partitions are split by adaptive execution.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.text import pad_sequence
from ferrule.operators.ordering import with_positions

PAD = "<PAD>"
UNK = "<UNK>"
# Broadcast a token lookup table only when it has at most this many rows
# (token + id: well under 100 MB at this bound).
BROADCAST_ROWS = 2_000_000
# Vector tables carry hundreds of floats per row; their bound is lower.
BROADCAST_VECTOR_ROWS = 50_000


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only for a table whose row count is measured below ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def build_vocabulary(tokens: DataFrame, col: str = "tokens", min_count: int = 3) -> DataFrame:
    """Tokens seen at least ``min_count`` times, numbered 0..V-1 by count descending
    then token; <PAD> = V and <UNK> = V+1 with NULL count."""
    counts = (
        tokens.select(F.explode(col).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
    )
    numbered = with_positions(counts, [F.col("count").desc(), F.col("token")], "token_id")
    kept = numbered.select("token", F.col("token_id").cast("int"), "count").persist()
    v = kept.count()
    spark = tokens.sparkSession
    special = spark.createDataFrame([(PAD, v, None), (UNK, v + 1, None)], "token string, token_id int, count bigint")
    return kept.unionByName(special)


def special_ids(vocab: DataFrame) -> tuple[int, int]:
    row = vocab.where(F.col("token").isin(PAD, UNK)).select("token", "token_id").collect()
    ids = {r["token"]: r["token_id"] for r in row}
    return ids[PAD], ids[UNK]


def token_ids_udf(words: DataFrame, unknown: int):
    """UDF of a list of tokens: their ids in ``words`` (token, token_id), ``unknown`` for others."""
    found = words.toArrow().combine_chunks()
    shared = words.sparkSession.sparkContext.broadcast((found["token"].combine_chunks(), np.append(found["token_id"].to_numpy(), unknown).astype(np.int32)))

    @F.arrow_udf("array<int>")
    def look_up(tokens: pa.Array) -> pa.Array:
        known, ids = shared.value
        at = pc.fill_null(pc.index_in(tokens.flatten(), value_set=known), len(known)).to_numpy()
        ends = np.cumsum(np.append(0, pc.fill_null(tokens.value_lengths(), 0).to_numpy()))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids[at]))

    return look_up


def encode_tokens(docs: DataFrame, vocab: DataFrame, key: str, n: int = 40, col: str = "tokens") -> DataFrame:
    """Token ids in order (unknown -> <UNK>), first ``n`` kept, right-padded with <PAD>.
    ``length`` is the number of real ids kept; a document without a key has none.

    A vocabulary of bounded size is shared with all tasks, which look the tokens up there. Only a
    larger one is joined, which moves every token kept."""
    pad_id, unk_id = special_ids(vocab)
    lookup = vocab.where(F.col("count").isNotNull()).select("token", "token_id")
    kept = F.slice(col, 1, n)
    if lookup.count() <= BROADCAST_ROWS:
        tokens = F.when(F.col(key).isNotNull(), kept).otherwise(F.array().cast("array<string>"))
        enc = docs.select(key, token_ids_udf(lookup, unk_id)(tokens).alias("ids"))
    else:
        ids = docs.select(key, F.posexplode(kept).alias("pos", "token")).join(lookup, "token", "left").select(
            key, "pos", F.coalesce(F.col("token_id"), F.lit(unk_id)).alias("token_id")
        )
        grouped = ids.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "token_id"))).alias("s"))
        enc = docs.select(key).join(grouped, key, "left").select(
            key, F.coalesce(F.transform("s", lambda e: e["token_id"]), F.array().cast("array<int>")).alias("ids")
        )
    return enc.select(
        key,
        pad_sequence(F.col("ids"), n, pad_id).alias("token_ids"),
        F.size("ids").alias("length"),
    )


def embedding_table(vocab: DataFrame, vectors: DataFrame, dim: int, seed: int = 0) -> DataFrame:
    """Learned vectors by token id, plus seeded uniform [0, 1) rows for <PAD> and <UNK>."""
    learned = vocab.where(F.col("count").isNotNull()).join(vectors, "token").select(
        "token_id", "token", F.col("vector").cast("array<float>")
    )
    pad_id, unk_id = special_ids(vocab)
    rng = np.random.RandomState(seed)
    rows = [
        (pad_id, PAD, [float(x) for x in rng.uniform(0, 1, dim).astype(np.float32)]),
        (unk_id, UNK, [float(x) for x in rng.uniform(0, 1, dim).astype(np.float32)]),
    ]
    spark: SparkSession = vocab.sparkSession
    special = spark.createDataFrame(rows, "token_id int, token string, vector array<float>")
    return learned.unionByName(special)


def _mean_vector(table: DataFrame):
    """UDF of (token_ids, length): the mean of the table's vectors of the first ``length`` ids."""
    found = table.select("token_id", "vector").toArrow().combine_chunks()
    ids = found["token_id"].to_numpy()
    vectors = np.asarray(found["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
    shared = table.sparkSession.sparkContext.broadcast(vectors[np.argsort(ids)])  # ids run from 0 without gaps

    @F.arrow_udf("array<double>")
    def mean(token_ids: pa.Array, length: pa.Array) -> pa.Array:
        rows, n = shared.value, length.to_numpy()
        ids = token_ids.flatten().to_numpy().reshape(len(n), -1)
        out = np.zeros((len(n), rows.shape[1]))
        for i in np.flatnonzero(n):
            rows[ids[i, : n[i]]].mean(axis=0, dtype=np.float64, out=out[i])
        ends = np.arange(len(n) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()), mask=pa.array(n == 0))

    return mean


def with_mean_vector(encoded: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``encoded`` and ``vector``: the element-wise mean of the vectors of each document's first
    ``length`` ids (<UNK> included, <PAD> excluded); length 0 gives NULL.

    A table of bounded size is shared with all tasks, which look the vectors up there. Only a
    larger one is joined, which moves a vector for every token."""
    if table.count() <= BROADCAST_VECTOR_ROWS:
        return encoded.withColumn("vector", _mean_vector(table)("token_ids", "length"))
    ids = encoded.select(key, F.posexplode("token_ids").alias("pos", "token_id"), "length").where(
        F.col("pos") < F.col("length")
    )
    vecs = maybe_broadcast(
        table.select("token_id", array_to_vector(F.col("vector").cast("array<double>")).alias("v")),
        BROADCAST_VECTOR_ROWS,
    )
    means = (
        ids.join(vecs, "token_id")
        .groupBy(key)
        .agg(Summarizer.mean(F.col("v")).alias("m"))
        .select(key, vector_to_array("m").alias("vector"))
    )
    return encoded.join(means, key, "left")


def pooled_vectors(encoded: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Key and mean vector of each document, as in :func:`with_mean_vector`."""
    return with_mean_vector(encoded, table, key).select(key, "vector")


def _summaries(log_odds: DataFrame):
    """UDF of (token_ids, length, fold): sum, mean, maximum and minimum of the log-odds of the first ``length`` ids."""
    found = log_odds.select("token_id", "fold", "log_odds").toPandas()
    values = np.zeros((found["fold"].max() + 1, found["token_id"].max() + 1))
    values[found["fold"], found["token_id"]] = found["log_odds"]
    shared = log_odds.sparkSession.sparkContext.broadcast(values)

    @F.arrow_udf("array<double>")
    def summarise(token_ids: pa.Array, length: pa.Array, fold: pa.Array) -> pa.Array:
        n = length.to_numpy()[:, None]
        ids = token_ids.flatten().to_numpy().reshape(len(n), -1)
        real = np.arange(ids.shape[1]) < n
        odds = shared.value[fold.to_numpy()[:, None], np.where(real, ids, 0)]
        total = np.where(real, odds, 0.0).sum(axis=1, keepdims=True)
        most = np.where(real, odds, -np.inf).max(axis=1, keepdims=True)
        least = np.where(real, odds, np.inf).min(axis=1, keepdims=True)
        out = np.where(n > 0, np.hstack([total, total / np.maximum(n, 1), most, least]), 0.0)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * 4), pa.array(out.ravel()))

    return summarise


def with_log_odds_summaries(encoded: DataFrame, log_odds: DataFrame, fold: Column) -> DataFrame:
    """``encoded`` and ``odds``: sum, mean, maximum and minimum of the log-odds of each document's
    first ``length`` ids (all 0 without ids). ``log_odds`` has token_id, fold and log_odds for
    every id but <PAD>; ``fold`` picks the document's values."""
    return encoded.withColumn("odds", _summaries(log_odds)("token_ids", "length", fold))


def token_log_odds(encoded: DataFrame, labels: DataFrame, vocab: DataFrame, key: str,
                   smoothing: float = 5.0) -> DataFrame:
    """Smoothed log-odds of each vocabulary id between label 1 and label 0.

    log_odds = ln((n1 + a) / (T1 + a V)) - ln((n0 + a) / (T0 + a V)), where n1 and
    n0 count the id's occurrences among the kept ids of label-1 and label-0
    documents, T1 and T0 are the total occurrences per label and V the number of
    ids (<UNK> included, <PAD> excluded). One grouped aggregation over the
    exploded ids; the per-label totals are two scalars."""
    ids = encoded.join(labels.select(key, F.col("label").cast("int").alias("label")), key).select(
        F.posexplode("token_ids").alias("pos", "token_id"), "length", "label"
    ).where(F.col("pos") < F.col("length"))
    counts = ids.groupBy("token_id").agg(
        F.sum("label").alias("n1"), F.sum(F.lit(1) - F.col("label")).alias("n0")
    )
    totals = counts.agg(F.sum("n1").alias("t1"), F.sum("n0").alias("t0")).first()
    pad_id, _ = special_ids(vocab)
    v = vocab.where(F.col("token_id") != pad_id).count()
    a = float(smoothing)
    t1, t0 = float(totals["t1"] or 0), float(totals["t0"] or 0)
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("double")
    n0 = F.coalesce(F.col("n0"), F.lit(0)).cast("double")
    lo = F.log((n1 + a) / F.lit(t1 + a * v)) - F.log((n0 + a) / F.lit(t0 + a * v))
    out = vocab.where(F.col("token_id") != pad_id).select("token_id").join(counts, "token_id", "left").select(
        "token_id", lo.alias("log_odds")
    )
    return out


def token_log_odds_out_of_fold(encoded: DataFrame, labels: DataFrame, vocab: DataFrame, key: str,
                               folds: int, smoothing: float = 5.0, seed: int = 0) -> DataFrame:
    """(token_id, fold, log_odds): the smoothed log-odds of :func:`token_log_odds`
    computed for each fold from the documents of all other folds.

    A document's fold is a seeded hash of its key modulo ``folds``. Features of a
    training document built from its own fold's row never saw its label, so a
    model fitted on them is calibrated as on unseen documents. Counts per
    (token, fold) are one grouped aggregation; subtracting them from the token
    totals gives the out-of-fold counts, V x folds rows in all."""
    fold = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(int(folds))).cast("int")
    ids = encoded.join(labels.select(key, F.col("label").cast("int").alias("label")), key).select(
        fold.alias("fold"), F.posexplode("token_ids").alias("pos", "token_id"), "length", "label"
    ).where(F.col("pos") < F.col("length"))
    per_fold = ids.groupBy("token_id", "fold").agg(
        F.sum("label").alias("f1"), F.sum(F.lit(1) - F.col("label")).alias("f0")
    )
    fold_totals = {
        r["fold"]: (float(r["t1"]), float(r["t0"]))
        for r in per_fold.groupBy("fold").agg(F.sum("f1").alias("t1"), F.sum("f0").alias("t0")).collect()
    }
    all_t1 = sum(t[0] for t in fold_totals.values())
    all_t0 = sum(t[1] for t in fold_totals.values())
    # out-of-fold totals per fold: a folds-sized lookup, applied as a literal map
    oof_t1 = F.create_map(*[x for f in range(folds) for x in (F.lit(f), F.lit(all_t1 - fold_totals.get(f, (0.0, 0.0))[0]))])
    oof_t0 = F.create_map(*[x for f in range(folds) for x in (F.lit(f), F.lit(all_t0 - fold_totals.get(f, (0.0, 0.0))[1]))])
    totals = per_fold.groupBy("token_id").agg(F.sum("f1").alias("n1"), F.sum("f0").alias("n0"))
    pad_id, _ = special_ids(vocab)
    tokens = vocab.where(F.col("token_id") != pad_id).select("token_id")
    v = tokens.count()
    a = float(smoothing)
    grid = tokens.join(totals, "token_id", "left").select(
        "token_id", "n1", "n0", F.explode(F.sequence(F.lit(0), F.lit(int(folds) - 1))).alias("fold")
    )
    oof = grid.join(per_fold, ["token_id", "fold"], "left")
    n1 = (F.coalesce(F.col("n1"), F.lit(0)) - F.coalesce(F.col("f1"), F.lit(0))).cast("double")
    n0 = (F.coalesce(F.col("n0"), F.lit(0)) - F.coalesce(F.col("f0"), F.lit(0))).cast("double")
    t1 = F.element_at(oof_t1, F.col("fold"))
    t0 = F.element_at(oof_t0, F.col("fold"))
    lo = F.log((n1 + a) / (t1 + a * v)) - F.log((n0 + a) / (t0 + a * v))
    return oof.select("token_id", "fold", lo.alias("log_odds"))
