"""Image intake and tensors against NumPy on images the test builds."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.models import autoencoder
from ferrule.plans import faces


@pytest.fixture
def images(spark):
    rng = np.random.default_rng(3)
    grey = rng.integers(0, 256, size=(4, 5), dtype=np.uint8)
    colour = rng.integers(0, 256, size=(4, 5, 3), dtype=np.uint8)
    # made up for the test: a valid grey and colour image, a truncated one and one without pixels
    rows = [
        (1, "train/1.jpg", "train", 4, 5, 1, grey.tobytes()),
        (2, "test/2.jpg", "test", 4, 5, 3, colour.tobytes()),
        (3, "train/3.jpg", "train", 4, 5, 1, grey.tobytes()[:-1]),
        (4, "train/4.jpg", "train", 4, 5, 3, None),
    ]
    df = spark.createDataFrame(
        rows, "image_id long, path string, split string, height int, width int, channels int, pixels binary"
    )
    return df, grey, colour


def test_ingest_converts_to_rgb_and_quarantines(images):
    df, grey, colour = images
    valid, bad = faces.ingest(df)
    got = {r["image_id"]: bytes(r["rgb"]) for r in valid.collect()}
    assert got == {1: np.repeat(grey[:, :, None], 3, axis=2).tobytes(), 2: colour.tobytes()}
    assert {r["image_id"]: r["reason"] for r in bad.collect()} == {3: "wrong length", 4: "null"}


def test_tensors_are_channel_first_in_unit_range(images):
    df, _, colour = images
    valid, _ = faces.ingest(df)
    got = {r["image_id"]: (list(r["shape"]), np.asarray(r["values"])) for r in faces.tensors(valid).collect()}
    shape, values = got[2]
    assert shape == [3, 4, 5]
    np.testing.assert_allclose(values, (colour.transpose(2, 0, 1) / 255.0).reshape(-1), rtol=1e-6)


def test_faces_of_any_size_get_features(spark):
    """Made-up grey images: 48 x 48 and 50 x 30."""
    from ferrule.plans.faces import ingest, latent

    rows = [(i, "p", "train", h, w, 1, bytearray([100]) * (h * w)) for i, (h, w) in enumerate([(48, 48), (50, 30)])]
    table = spark.createDataFrame(rows, "image_id long, path string, split string, height int, width int, channels int, pixels binary")
    got = latent(ingest(table)[0]).collect()
    assert sorted(r.image_id for r in got) == [0, 1]
    assert all(len(r.features) == 576 and abs(v - 100 / 255) < 1e-9 for r in got for v in r.features)


def test_forward_pass_memory_does_not_grow_with_the_batch():
    images = np.random.default_rng(1).uniform(-1, 1, (400, 3, 32, 32)).astype(np.float32)
    weights = autoencoder.seeded_weights()
    tracemalloc.start()
    latent, decoded = autoencoder.forward(images, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6 and latent.shape == (400, 16, 8, 8) and decoded.shape == images.shape
    alone = autoencoder.forward(images[399:], weights)
    assert np.allclose(latent[399:], alone[0], atol=1e-5) and np.allclose(decoded[399:], alone[1], atol=1e-5)


@pytest.mark.parametrize("rows", [lambda t: faces.ingest(t)[0]])
def test_workers_get_few_images_at_a_time(spark, rows):
    @F.pandas_udf("long")
    def together(ids):
        return ids * 0 + len(ids)

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    images = spark.range(0, 2000, numPartitions=1).select(
        F.col("id").alias("tile_id"), F.col("id").alias("image_id"), F.lit("").alias("path"), F.lit("train").alias("split"),
        *[F.lit(1).alias(c) for c in ("height", "width", "channels")], F.unhex(F.lit("7F")).alias("pixels"),
    )
    try:
        valid = rows(images)
        assert valid.select(together(valid[0]).alias("n")).agg(F.max("n"), F.count("n")).first() == (256, 2000)
    finally:
        spark.conf.set(name, before)
