"""Nearest neighbours against the full product of all vectors."""

import os

import numpy as np
import pytest

from ferrule.llm import neighbours as n


def exact(ids, vectors, query_ids, k):
    out = {}
    for q in query_ids:
        score = vectors @ vectors[ids.index(q)]
        order = sorted((-s, i) for s, i in zip(score, ids) if i != q)[:k]
        out[q] = [(i, -s) for s, i in order]
    return out


def test_recall_and_scores(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    rows = sorted(table.select("vec_id", "embedding").collect())
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    got = n.nearest(table, table.where("vec_id % 20 = 0")).collect()
    expected = exact(ids, vectors, [i for i in ids if i % 20 == 0], 20)
    found = {(r.query_id, r.vec_id) for r in got}
    true = {(q, i) for q, own in expected.items() for i, _ in own}
    assert len(got) == 20 * len(expected) and len(found & true) / len(true) >= 0.9
    for r in got:
        assert r.score == pytest.approx(vectors[ids.index(r.query_id)] @ vectors[ids.index(r.vec_id)], abs=1e-12)


def test_equal_vectors_unequal_lengths_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=4) * rng.integers(1, 9)).tolist()) for i in range(30)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(30, 90)]
    odd = [(90, None), (91, []), (92, [0.0] * 4), (93, [1.0, None, 1.0, 1.0]), (94, [float("nan")] * 4), (95, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4), (60, [1.0, 2.0, 3.0, 4.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, ids string")
    got = n.nearest(table, table.where("vec_id % 10 = 0"), k=7, reach=99.0).orderBy("query_id", "rank").collect()
    expected = exact([r[0] for r in rows], np.array([r[1] for r in rows]), range(0, 90, 10), 7)
    assert [(r.query_id, r.vec_id) for r in got] == [(q, i) for q, own in expected.items() for i, _ in own]


def test_few_candidates_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.5])], "vec_id long, embedding array<double>")
    got = n.nearest(table, table.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in got) == [(1, 1, 0.0), (2, 2, -1.0)]
    assert n.nearest(table.limit(0), table).collect() == []


def test_vectors_of_another_length_change_nothing(spark):
    rows = [(i, [float(i), 1.0]) for i in range(9)]
    table = spark.createDataFrame([*rows, (20, [1e9, 1.0, 1.0]), (21, [2.0, 1.0, 1.0])], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank, r.vec_id) for r in n.nearest(table, table.where("vec_id IN (0, 3, 20)"), k=2).collect()}
    assert got == {(0, 1, 1), (0, 2, 2), (3, 1, 8), (3, 2, 7), (20, 1, 21)}
