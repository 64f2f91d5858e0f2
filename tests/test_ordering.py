"""Positions, splits and batches: complete, disjoint and independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from ferrule.operators.ordering import assign_batches, head_split, holdout_split, k_fold, with_positions


@pytest.fixture
def keyed(spark):
    # 1,003 keys spread over 7 partitions in scrambled order
    return spark.range(0, 1003, 1, 7).select(((F.col("id") * 7919) % 1003).alias("key"))


def test_positions_are_gap_free_and_ordered(keyed):
    rows = with_positions(keyed, [F.col("key")], "pos", base=1).collect()
    got = sorted((r["pos"], r["key"]) for r in rows)
    assert got == [(i + 1, i) for i in range(1003)]


def test_positions_ignore_partitioning(keyed):
    a = {r["key"]: r["pos"] for r in with_positions(keyed, [F.col("key")], "pos").collect()}
    b = {r["key"]: r["pos"] for r in with_positions(keyed.repartition(3), [F.col("key")], "pos").collect()}
    assert a == b


def test_head_split_sizes(keyed):
    parts = {r["key"]: r["part"] for r in head_split(keyed, [F.col("key")], 100).collect()}
    assert sorted(k for k, p in parts.items() if p == "train") == list(range(100))
    assert sum(p == "validation" for p in parts.values()) == 903


def test_holdout_is_exact_and_seeded(keyed):
    a = {r["key"]: r["holdout"] for r in holdout_split(keyed, "key", 0.25, seed=3).collect()}
    b = {r["key"]: r["holdout"] for r in holdout_split(keyed.repartition(2), "key", 0.25, seed=3).collect()}
    assert a == b
    assert sum(a.values()) == round(0.25 * 1003)


def test_k_fold_holds_out_one_contiguous_block(keyed):
    rows = k_fold(keyed, "key", 0.25, fold=1).collect()
    held = sorted(r["key"] for r in rows if r["holdout"])
    size = round(1003 * 0.25)
    assert held == list(range(size, 2 * size))


@pytest.mark.parametrize("drop_last", [True, False])
def test_batches_have_fixed_size(keyed, drop_last):
    rows = assign_batches(keyed, "key", 64, seed=0, drop_last=drop_last).groupBy("batch").count().collect()
    sizes = sorted((r["batch"], r["count"]) for r in rows)
    full = 1003 // 64
    assert [s for _, s in sizes[:full]] == [64] * full
    if drop_last:
        assert len(sizes) == full
    else:
        assert sizes[-1] == (full, 1003 - full * 64)
