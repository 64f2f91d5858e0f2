"""Streaming forecast scoring of 18-row scoring blocks.

Rows of a block may arrive over several micro-batches. Rows wait in a pending
table (one partition per batch id) until their block has all 18 features; the
block is then scored with the saved model and appended to the output. When the
stream has no more input, :func:`flush_pending` scores blocks that never
completed, so the final output equals batch scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.config import job_dir
from ferrule.functions.readings import FEATURES, canonical_feature
from ferrule.plans.forecast import saved_forecaster, score_blocks
from ferrule.sources.tables import SCHEMAS
from ferrule.streaming.common import EPOCH, read_epochs, run_stream, table_stream, write_epoch

OUT_SCHEMA = "id string, value double"


def _out_schema(spark: SparkSession):
    return spark.createDataFrame([], OUT_SCHEMA).schema


def _done_ids(spark: SparkSession, out: str, before: int | None) -> DataFrame | None:
    prev = read_epochs(spark, out, _out_schema(spark), before)
    return None if prev is None else prev.select(F.col("id").alias("block_id"))


def _pending_before(spark: SparkSession, pending: str, epoch: int) -> DataFrame | None:
    prev = read_epochs(spark, pending, SCHEMAS["forecast_blocks"], epoch)
    if prev is None:
        return None
    last = prev.agg(F.max(EPOCH)).first()[0]
    if last is None:
        return None
    return prev.where(F.col(EPOCH) == last).drop(EPOCH)


def start_block_scoring(spark: SparkSession, data_dir: str, model, base: str, available_now: bool = True,
                        max_files: int | None = None):
    """Score blocks of ``forecast_blocks`` as they complete; progress under ``base``."""
    out, pending = f"{base}/forecasts", f"{base}/pending"
    stream = table_stream(spark, data_dir, "forecast_blocks", SCHEMAS["forecast_blocks"], max_files).dropDuplicates()

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch
        prev = _pending_before(spark, pending, epoch)
        if prev is not None:
            rows = rows.unionByName(prev).dropDuplicates()
        done = _done_ids(spark, out, epoch)
        if done is not None:
            rows = rows.join(done, "block_id", "left_anti")
        rows = rows.persist()
        complete = (
            rows.withColumn("canon", canonical_feature(F.col("feature")))
            .where(F.col("canon").isNotNull())
            .groupBy("block_id")
            .agg(F.count_distinct("canon").alias("nf"))
            .where(F.col("nf") == len(FEATURES))
            .select("block_id")
        )
        ready = rows.join(complete, "block_id", "left_semi")
        write_epoch(score_blocks(ready, model), out, epoch)
        write_epoch(rows.join(complete, "block_id", "left_anti"), pending, epoch)
        rows.unpersist()

    return run_stream(stream, f"{base}/progress", handle, available_now)


def flush_pending(spark: SparkSession, model, base: str) -> None:
    """At the end of the stream, score blocks still waiting for rows."""
    out, pending = f"{base}/forecasts", f"{base}/pending"
    prev = read_epochs(spark, pending, SCHEMAS["forecast_blocks"])
    if prev is None:
        return
    last = prev.agg(F.max(EPOCH)).first()[0]
    if last is None:
        return
    rows = prev.where(F.col(EPOCH) == last).drop(EPOCH)
    done = _done_ids(spark, out, None)
    if done is not None:
        rows = rows.join(done, "block_id", "left_anti")
    # the flush is stored as the batch after the last one, so a repeat overwrites it
    write_epoch(score_blocks(rows, model), out, int(last) + 1)


def read_forecasts(spark: SparkSession, base: str) -> DataFrame:
    df = read_epochs(spark, f"{base}/forecasts", _out_schema(spark))
    return df.select("id", "value") if df is not None else spark.createDataFrame([], OUT_SCHEMA)


def forecast_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_forecaster(spark, data_dir)
    base = job_dir(spark, "forecast_stream", data_dir)
    start_block_scoring(spark, data_dir, model, base)
    flush_pending(spark, model, base)
    return read_forecasts(spark, base)
