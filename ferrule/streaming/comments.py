"""Streaming comment preparation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.config import job_dir
from ferrule.operators.vocab import encode_tokens
from ferrule.plans import text as TX
from ferrule.sources.tables import SCHEMAS
from ferrule.streaming.common import read_epochs, run_stream, table_stream, write_epoch

PREPARED = "comment_id bigint, text string, tokens array<string>, token_ids array<int>"
SCORED = "comment_id bigint, probability double, label int"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def start_comment_prep(spark: SparkSession, data_dir: str, vocab: DataFrame, base: str,
                       available_now: bool = True, max_files: int | None = None):
    """Normalise, tokenise and encode arriving comments with a fixed vocabulary;
    a comment_id delivered again is dropped."""
    vocab = vocab.persist()
    stream = table_stream(spark, data_dir, "user_comments", SCHEMAS["user_comments"], max_files).dropDuplicates(
        ["comment_id"]
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        prepared = TX.prepare(batch).select("comment_id", "text", "tokens").persist()
        enc = encode_tokens(prepared, vocab, "comment_id", TX.SEQ_LEN)
        write_epoch(prepared.join(enc.select("comment_id", "token_ids"), "comment_id"), f"{base}/prepared", epoch)
        prepared.unpersist()

    return run_stream(stream, f"{base}/progress", handle, available_now)


def comment_stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_dir(spark, "comment_stream", data_dir)
    vocab = TX.comment_vocabulary(spark, data_dir)
    start_comment_prep(spark, data_dir, vocab, base)
    return read_epochs(spark, f"{base}/prepared", _schema(spark, PREPARED)).select(
        "comment_id", "text", "tokens", "token_ids"
    )


def start_comment_scoring(spark: SparkSession, data_dir: str, passes: list[int], base: str,
                          available_now: bool = True, max_files: int | None = None):
    """Score arriving test comments with the saved checkpoints (each loaded once
    here and shipped to executors with the plan)."""
    stream = (
        table_stream(spark, data_dir, "user_comments", SCHEMAS["user_comments"], max_files)
        .where(F.col("split") == "test")
        .dropDuplicates(["comment_id"])
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        # the stream's state fixes the partitions of a batch, however few comments they hold
        spread = batch.repartition(batch.sparkSession.sparkContext.defaultParallelism, "comment_id")
        write_epoch(TX.score_comments(spark, data_dir, spread, passes), f"{base}/scored", epoch)

    return run_stream(stream, f"{base}/progress", handle, available_now)


def comment_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_dir(spark, "comment_scoring_stream", data_dir)
    passes = TX.ensemble_passes(spark, data_dir)
    start_comment_scoring(spark, data_dir, passes, base)
    return read_epochs(spark, f"{base}/scored", _schema(spark, SCORED)).select("comment_id", "probability", "label")
