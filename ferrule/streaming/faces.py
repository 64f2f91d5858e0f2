"""Streaming face-image intake: validate, convert to RGB, quarantine bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrule.config import job_dir
from ferrule.plans.faces import ingest
from ferrule.sources.tables import SCHEMAS
from ferrule.streaming.common import read_epochs, run_stream, table_stream, write_epoch

VALID = "image_id bigint, path string, split string, height int, width int, rgb binary"
BAD = "image_id bigint, path string, split string, reason string"


def start_face_ingest(spark: SparkSession, data_dir: str, base: str, available_now: bool = True,
                      max_files: int | None = None):
    stream = table_stream(spark, data_dir, "face_images", SCHEMAS["face_images"], max_files)

    def handle(batch: DataFrame, epoch: int) -> None:
        good, bad = ingest(batch.persist())
        write_epoch(good, f"{base}/images", epoch)
        write_epoch(bad, f"{base}/quarantine", epoch)
        batch.unpersist()

    return run_stream(stream, f"{base}/progress", handle, available_now)


def face_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_dir(spark, "face_stream", data_dir)
    start_face_ingest(spark, data_dir, base)
    schema = spark.createDataFrame([], VALID).schema
    return read_epochs(spark, f"{base}/images", schema).select(*schema.fieldNames())
