"""Explicit schemas of the input tables and a reader that enforces them.

Reading with a declared schema avoids inference passes over the data and makes
a drifted file fail loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOURS = 24
BLOCK_HOURS = 9
N_CENSUS_FEATURES = 106


def _sheet_schema() -> T.StructType:
    fields = [
        T.StructField("station_id", T.LongType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("feature", T.StringType()),
    ]
    fields += [T.StructField(f"h{h}", T.StringType()) for h in range(HOURS)]
    fields.append(T.StructField("loaded_at", T.TimestampNTZType()))
    return T.StructType(fields)


def _block_schema() -> T.StructType:
    fields = [T.StructField("block_id", T.StringType()), T.StructField("feature", T.StringType())]
    fields += [T.StructField(f"h{h}", T.StringType()) for h in range(BLOCK_HOURS)]
    return T.StructType(fields)


def _census_schema() -> T.StructType:
    fields = [T.StructField("row_id", T.LongType()), T.StructField("split", T.StringType())]
    fields += [T.StructField(f"f{i}", T.DoubleType()) for i in range(N_CENSUS_FEATURES)]
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "air_readings": _sheet_schema(),
    "forecast_blocks": _block_schema(),
    "census_rows": _census_schema(),
    "census_labels": T.StructType(
        [T.StructField("row_id", T.LongType()), T.StructField("label", T.IntegerType())]
    ),
    "face_images": T.StructType(
        [
            T.StructField("image_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("split", T.StringType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("channels", T.IntegerType()),
            T.StructField("pixels", T.BinaryType()),
        ]
    ),
    "face_labels": T.StructType(
        [T.StructField("image_id", T.LongType()), T.StructField("label", T.IntegerType())]
    ),
    "tile_images": T.StructType(
        [
            T.StructField("tile_id", T.LongType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("channels", T.IntegerType()),
            T.StructField("pixels", T.BinaryType()),
        ]
    ),
    "tile_anchors": T.StructType(
        [T.StructField("tile_id", T.LongType()), T.StructField("cluster", T.IntegerType())]
    ),
    "user_comments": T.StructType(
        [
            T.StructField("comment_id", T.LongType()),
            T.StructField("author_id", T.LongType()),
            T.StructField("posted_at", T.TimestampNTZType()),
            T.StructField("split", T.StringType()),
            T.StructField("comment", T.StringType()),
        ]
    ),
    "comment_labels": T.StructType(
        [T.StructField("comment_id", T.LongType()), T.StructField("label", T.IntegerType())]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
