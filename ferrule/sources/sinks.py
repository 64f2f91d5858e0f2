"""File sinks: ordered prediction CSVs and the comma-terminated token file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_predictions_csv(df: DataFrame, path: str, order_by: Column, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, rows ordered by ``order_by``.

    Output is range-partitioned by the sort, so part files are in order; one file
    is written only on request because it funnels the data through one task.
    Reruns overwrite the same folder.
    """
    out = df.orderBy(order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_predictions_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a prediction CSV written by :func:`write_predictions_csv`."""
    return spark.read.option("header", True).schema(schema).csv(path)
