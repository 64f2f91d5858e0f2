"""Images kept as files: folders of PNG or JPEG files with a label file beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrule.functions.pixels import from_bgr
from ferrule.operators.ordering import with_positions


def read_image_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(images, files) of a folder; each image is decoded on an executor.

    Images have name (the file name), height, width and rgb (row-major, channel last in R, G, B
    order); grey ones repeat their value and transparency is left out. Files have path, name and
    position (from 0, by ascending code points of the name), unreadable and empty ones too. Spark's
    driver lists the folder, so it holds a path for each file."""
    read = spark.read.format("image").option("dropInvalid", True).load(folder)
    images = read.select(F.col("image.origin").alias("path"), "image.*")
    images = images.select(F.element_at(F.split("path", "/"), -1).alias("name"), "height", "width", from_bgr(F.col("data"), F.col("nChannels")).alias("rgb"))
    listed = sorted((path.rsplit("/", 1)[-1], path) for path in read.inputFiles())
    files = spark.createDataFrame([(path, name, i) for i, (name, path) in enumerate(listed)], "path string, name string, position long")
    return images, files


def labelled_images(spark: SparkSession, folder: str, label_file: str, quarantine: str) -> DataFrame:
    """Images of a folder with labels from a CSV file (id,label) that has a line for each file.

    The labels follow the positions of the files, so the ids in the label file only count lines.
    An unreadable file keeps its place: its label is left out with it, and its path is written
    to the quarantine folder. File names are whole numbers plus an extension.

    Returns image_id (the number), position, label, height, width and rgb."""
    images, files = read_image_folder(spark, folder)
    files.join(images, "name", "left_anti").write.mode("overwrite").parquet(quarantine)
    labels = with_positions(spark.read.schema("id bigint, label int").csv(label_file, header=True), ["id"], "position")
    number = F.substring_index("name", ".", 1).cast("bigint").alias("image_id")
    return images.join(files, "name").join(labels.drop("id"), "position").select(number, "position", "label", "height", "width", "rgb")
