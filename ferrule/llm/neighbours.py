"""Nearest neighbours by multiprobe p-stable hashing.

Each table projects the vectors on random normal directions and cuts the projections
into cells; a bucket is a cell of every direction. A near vector often lies in a bucket
next to the query's. The squared distance from the query's projections to a bucket's cells
estimates how likely it holds near vectors, so buckets are visited in this order up to a
fixed reach. The candidates of all tables are merged and ranked by their exact products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

TABLES, DIRECTIONS, WIDTH = 4, 16, 2.0
#: Largest estimated squared distance (in cells) of a bucket that is visited.
REACH = 2.0
BLOCK, QUERY_BLOCK = 4096, 1024

_FOUND = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])


def _visits(vectors: np.ndarray, queries: np.ndarray, longest: float, least: int, reach: float) -> np.ndarray:
    """Which vectors each query meets in the buckets that it visits (queries x vectors).

    Products are turned into distances by one more dimension that gives all vectors the
    same length. A query that has met too few goes on to the next buckets.
    """
    random = np.random.default_rng(11)
    rest = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1) / longest**2))
    vectors = np.column_stack((vectors / longest, rest))
    queries = np.column_stack((queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))))
    cost = np.full((len(queries), len(vectors)), np.inf, np.float32)
    for _ in range(TABLES):
        directions, shift = random.normal(size=(vectors.shape[1], DIRECTIONS)), random.uniform(0, 1, DIRECTIONS)
        cells = np.floor(vectors @ directions / WIDTH + shift).astype(np.int64)
        buckets, own = np.unique(cells, axis=0, return_inverse=True)
        places = queries @ directions / WIDTH + shift
        low, high = buckets.min(), buckets.max() + 1
        span = np.arange(low, high)
        gap = np.maximum(0, np.maximum(span - places[:, :, None], places[:, :, None] - span - 1)) ** 2
        marks = np.zeros((len(buckets), DIRECTIONS, len(span)), np.float32)
        marks[np.arange(len(buckets))[:, None], np.arange(DIRECTIONS), buckets - low] = 1
        order = gap.reshape(len(queries), -1).astype(np.float32) @ marks.reshape(len(buckets), -1).T
        np.minimum(cost, order[:, own.ravel()], out=cost)
    enough = np.partition(cost, least - 1, axis=1)[:, least - 1] if least < len(vectors) else np.full(len(queries), np.inf)
    return cost <= np.maximum(reach, enough)[:, None]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", reach: float = REACH) -> DataFrame:
    """The k vectors with the largest inner product found for each query.

    Returns query_id, rank (from 1), vec_id and score, the product in double precision;
    equal scores are ranked by vec_id. A query never finds the row with its own id. It finds
    fewer than k only if there are fewer candidates.

    Vectors that are null, empty, all zero or hold null or non-finite values take no part.
    Those with different numbers of components are searched apart, so a query finds only
    vectors with as many as its own. Equal vectors are searched once, and k + 1 of their ids
    are kept, as no query can return more. Repeated rows count once. Other columns are ignored.

    Every block of queries meets every block of vectors, but only vectors in the buckets that
    a query visits are multiplied with it.
    """
    valid = lambda t: t.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")).where(
        "id IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x <> 0)"
    ).distinct()
    rows, asked = valid(vectors), valid(queries)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    size = F.size("v").alias("size")
    sizes = rows.groupBy(size).agg(F.max(length).alias("longest"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    sizes = sizes.join(asked.groupBy(size).agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("parts")), "size").checkpoint()

    ranked = rows.withColumn("r", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("r") <= k + 1)
    alike = ranked.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    alike = alike.join(sizes, F.size("v") == F.col("size")).withColumn("block", F.pmod(F.xxhash64("v"), F.col("blocks"))).withColumn("part", every("parts"))
    asked = asked.join(sizes, F.size("v") == F.col("size")).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn("block", every("blocks"))
    alike, asked = alike.select("size", "block", "part", "v", "ids", "longest"), asked.select(F.size("v").alias("size"), "block", "part", "v", "id")

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        left = left.take(pa.array(np.argsort([x[0].as_py() for x in left["ids"]])))
        own, query = matrix(left["v"]), matrix(right["v"])
        best = min(k + 1, len(own))
        picked, scores = [], []
        for vector, met in zip(query, _visits(own, query, left["longest"][0].as_py(), best, reach)):
            at = np.flatnonzero(met)
            score = own[at] @ vector
            if best < len(at):
                near = score >= -np.partition(-score, best - 1)[best - 1]
                at, score = at[near], score[near]
            order = np.argsort(-score, kind="stable")[:best]  # rows are in the order of their smallest ids
            picked.append(at[order])
            scores.append(score[order])
        ids = right["id"].to_numpy().repeat([len(x) for x in picked])
        return pa.table([ids, left["ids"].take(pa.array(np.concatenate(picked))), np.concatenate(scores)], schema=_FOUND)

    found = alike.groupBy("size", "block", "part").cogroup(asked.groupBy("size", "block", "part")).applyInArrow(search, "query_id long, ids array<long>, score double")
    each = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
