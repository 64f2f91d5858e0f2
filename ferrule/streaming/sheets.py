"""Streaming sheet merge: keep the current version per (station, day, feature)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrule.config import job_dir
from ferrule.plans.forecast import read_current_table, upsert_current_sheets
from ferrule.sources.tables import SCHEMAS
from ferrule.streaming.common import read_stream, run_stream, table_source, write_epoch


def start_sheet_upsert(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None, glob: str | None = None):
    """Merge every micro-batch of raw sheet rows into the current table; rows with
    unknown feature names go to quarantine. Replays are harmless: the merge is
    idempotent and the quarantine partition of a batch is overwritten."""
    stream = read_stream(spark, source, SCHEMAS["air_readings"], glob, max_files)

    def handle(batch: DataFrame, epoch: int) -> None:
        bad = upsert_current_sheets(spark, batch, table)
        write_epoch(bad, quarantine, epoch)

    return run_stream(stream, checkpoint, handle, available_now)


def sheet_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_dir(spark, "sheet_stream", data_dir)
    folder, _, glob = table_source(spark, data_dir, "air_readings", SCHEMAS["air_readings"])
    start_sheet_upsert(spark, folder, f"{base}/current", f"{base}/quarantine", f"{base}/progress", glob=glob)
    return read_current_table(spark, f"{base}/current")
