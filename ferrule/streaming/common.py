"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.config import is_folder, path_exists

EPOCH = "batch_id"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_source(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> tuple[str, T.StructType, str | None]:
    """Folder, schema and file pattern under which a table's files are found."""
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    return (table, schema, None) if is_folder(spark, table) else (data_dir, schema, f"{name}.parquet")


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream one table of a data folder: ``<name>.parquet`` is a file or a folder of part files."""
    return read_stream(spark, *table_source(spark, data_dir, name, schema), max_files)


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Replace the output partition of one batch (idempotent on replay)."""
    (
        df.withColumn(EPOCH, F.lit(int(epoch)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def read_epochs(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (all, or those with batch id < ``before``)."""
    if not path_exists(spark, path):
        return None
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col(EPOCH) < before)
    return df


def run_stream(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
               available_now: bool = True, name: str | None = None):
    """Run ``handler`` on every micro-batch; with ``available_now`` process what is
    there and stop. Returns the finished (or running) query."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q
