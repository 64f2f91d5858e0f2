"""Word vectors, their means and the rows that fits read, on invented texts."""

from collections import Counter

import numpy as np
from ferrule.models.word_vectors import association_rows, learn_word_vectors, neighbour_counts, orthonormal
from ferrule.operators import vocab as V


def test_neighbours_are_counted_by_distance(spark):
    texts = [["b", "a", "a", "c", "b"], ["c"], [], ["a", "c"]]
    want = Counter()
    for t in texts:
        for i, x in enumerate(t):
            for d, y in enumerate(t[i + 1 : i + 4], 1):
                want[min(x, y), max(x, y)] += 4 - d
    table = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    assert {(r.a, r.b): r.n for r in neighbour_counts(table, "tokens", 3).collect()} == want


def test_words_with_like_contexts_get_like_vectors(spark):
    rng = np.random.default_rng(0)
    # made up for the test: two topics of ten words each, and a word that always stands alone
    texts = [([f"{topic}{i}" for i in rng.integers(0, 10, 8)],) for topic in "xy" for _ in range(300)] + [(["alone"],)] * 3
    table = spark.createDataFrame(texts, "tokens array<string>")
    words = V.build_vocabulary(table).where("count IS NOT NULL").select("token", "token_id")
    got = {r.token: np.array(r.vector) for r in words.join(learn_word_vectors(table, "tokens", words, 30, 3, 16), "token_id").collect()}
    assert len(got) == 21 and all(len(v) == 30 and np.isfinite(v).all() and v.any() for v in got.values())
    like = lambda a, b: got[a] @ got[b] / np.linalg.norm(got[a]) / np.linalg.norm(got[b])
    pairs = [(i, j) for i in range(10) for j in range(i)]
    same, other = (np.mean([like(f"x{i}", f"{t}{j}") for i, j in pairs]) for t in "xy")
    assert same > other + 0.1
    assert learn_word_vectors(table, "tokens", words.limit(0), 30, 3, 16).count() == 0


def test_word_ids_are_counted_and_their_rows_spread_over_tasks(spark):
    table = spark.createDataFrame([([i % 50, (i * 7) % 50, (i * 3) % 50],) for i in range(500)], "ids array<int>")
    rows = association_rows(neighbour_counts(table, "ids", 2)).persist()
    assert rows.count() == 50 and rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    rows.unpersist()


def test_pooled_vectors_are_means_without_padding(spark, monkeypatch):
    table = spark.createDataFrame([(2, [5.0, 7.0]), (0, [1.0, 2.0]), (1, [3.0, -4.0])], "token_id int, vector array<float>")
    docs = spark.createDataFrame([(7, [0, 1, 1, 2], 3), (8, [2, 2, 2, 2], 0), (9, [2, 0, 2, 2], 2)], "id long, token_ids array<int>, length int")
    want = {7: [7 / 3, -2.0], 8: None, 9: [3.0, 4.5]}
    for most in (50_000, 0):  # looked up in a shared table, and joined
        monkeypatch.setattr(V, "BROADCAST_VECTOR_ROWS", most)
        got = {r.id: r.vector for r in V.pooled_vectors(docs, table, "id").collect()}
        assert got[8] is None and all(np.allclose(got[i], want[i]) for i in (7, 9)) and len(got) == 3


def test_orthonormal_columns_span_the_table():
    rng = np.random.default_rng(0)
    table = rng.normal(size=(200, 12)) * 10.0 ** -np.arange(12)
    for a in (table, np.hstack([table, table[:, :3]]), np.zeros((20, 4)), np.zeros((0, 0))):
        q = orthonormal(a)
        assert np.allclose(q.T @ q, np.eye(q.shape[1])) and np.allclose(q @ (q.T @ a), a)
