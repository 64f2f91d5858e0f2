"""Folders of PNG and JPEG files, broken ones among them."""

import numpy as np

from ferrule.sources.images import labelled_images


def write_image(spark, path, kind, pixels):
    """Let Java write an image given as an array of height x width x 1 (grey) or 3 (RGB) bytes."""
    jvm = spark.sparkContext._jvm
    height, width, channels = pixels.shape
    image = jvm.java.awt.image.BufferedImage(width, height, 10 if channels == 1 else 1)
    for y in range(height):
        for x in range(width):
            if channels == 1:
                image.getRaster().setSample(x, y, 0, int(pixels[y, x, 0]))
            else:
                image.setRGB(x, y, int(pixels[y, x] @ [65536, 256, 1]))
    assert jvm.javax.imageio.ImageIO.write(image, kind, jvm.java.io.File(str(path)))


def test_labels_follow_the_file_names_past_broken_files(spark, tmp_path):
    rng, folder = np.random.default_rng(0), tmp_path / "images"
    folder.mkdir()
    made = {n: rng.integers(0, 256, (3 + n % 4, 5, 1 if n % 2 else 3), np.uint8) for n in (2, 9, 10, 33)}
    for n, pixels in made.items():
        write_image(spark, folder / f"{n}.png", "png", pixels)
    flat = np.full((8, 8, 3), 120, np.uint8)
    write_image(spark, folder / "7.jpg", "jpg", flat)
    (folder / "1.png").write_bytes(b"")
    (folder / "20.png").write_bytes(b"made up for the test")
    names = sorted(p.name for p in folder.iterdir())
    (tmp_path / "labels.csv").write_text("id,label\n" + "".join(f"{i},{i + 100}\n" for i in range(len(names))))
    got = {r.image_id: r for r in labelled_images(spark, str(folder), str(tmp_path / "labels.csv"), str(tmp_path / "bad")).collect()}
    assert set(got) == {*made, 7}
    for n, r in got.items():
        assert (names[r.position].split(".")[0], r.label) == (str(n), r.position + 100)
        rgb = np.frombuffer(r.rgb, np.uint8).reshape(r.height, r.width, 3).astype(int)
        assert np.abs(rgb - (flat if n == 7 else made[n])).max() <= (3 if n == 7 else 0)
    assert {r.name for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == {"1.png", "20.png"}
