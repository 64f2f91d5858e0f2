"""Clean a document corpus for training a language model, stage by stage.

Each stage takes (spark, documents, data_dir) and returns a DataFrame, which is written
and read again as the next stage's documents. All but the last return the columns of the
documents table. `run` applies them to a folder's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrule.llm import decontamination, lines, near_duplicates, pieces, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; null and empty texts stay."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def thin_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without their copies of lines that stand all over the corpus.

    n_chars follows the new text. A document of which nothing but white space is left is
    dropped; null and empty texts stay. Repeated rows are thinned alike."""
    own = {c: f"_own_{c}" for c in docs.columns if c in ("n_lines", "n_removed")}
    thin = lines.remove_common_lines(docs.withColumnsRenamed(own)).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return thin.withColumn("n_chars", length).select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, which share 80% of their shingles or more."""
    gone = near_duplicates.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' piece ids, and whether decoding gives back the exact text. A null text has null ids.

    tokens and exact replace columns of the same names."""
    model = pieces.model_file(os.environ["TOKENIZER_DIR"])
    back = pieces.decode(pieces.encode(docs, model), model, output="_back")
    return back.withColumn("exact", F.expr("_back <=> text")).drop("text", "_back")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", thin_common_lines),
    ("near-dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents; each result is kept under spark.checkpoint.dir."""
    folder = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
