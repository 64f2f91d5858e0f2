"""Image stacks read back, and the encoder learned from tiles."""

import os

import numpy as np
import pytest
from ferrule.models import patches


def test_patches_join_to_the_image():
    x = np.arange(2 * 3 * 4 * 6.0).reshape(2, -1)
    assert patches.cut(x, (3, 4, 6), 2).shape == (2, 6, 12)
    assert (patches.join(patches.cut(x, (3, 4, 6), 2), (3, 4, 6), 2) == x).all()


def test_encoder_does_not_depend_on_partitions_or_need_rows(spark):
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame([((rng.integers(0, 256, 48) / 127.5 - 1).tolist(),) for _ in range(40)], "x array<float>")
    one, many = (patches.fit_encoder(rows.repartition(n), "x", (3, 4, 4), 2, 5) for n in (1, 7))
    assert (one.mean == many.mean).all() and (one.patterns == many.patterns).all()
    none = patches.fit_encoder(rows.limit(0), "x", (3, 4, 4), 2, 5)
    assert (none.mean == 0).all() and none.patterns.shape == (5, 12)
