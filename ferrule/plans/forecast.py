"""Hourly PM2.5 forecasting from raw station sheets.

Training: merge sheet deliveries to the current version, parse and repair the
hourly cells, pivot to 18-feature hourly vectors, build nine-hour windows,
keep plausible ones and fit a ridge forecaster. Scoring: fold each 18-row
scoring block into the same window layout and apply the saved weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.config import job_dir, path_exists
from ferrule.functions.readings import TARGET_INDEX, canonical_feature
from ferrule.models.forecaster import (
    DEFAULT_L2,
    as_forecaster,
    fit_forecaster,
    load_forecaster,
    save_forecaster,
)
from ferrule.operators import sheets as S
from ferrule.operators.ordering import assign_batches
from ferrule.sources.sinks import read_predictions_csv, write_predictions_csv
from ferrule.sources.tables import read_table

LAST_TARGET_INDEX = S.WINDOW * TARGET_INDEX + S.WINDOW - 1  # PM2.5 one hour before the target

CURRENT_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("day", T.DateType()),
     T.StructField("feature", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in S.HOUR_COLS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)
# The stored table adds the feature name as delivered, and its partition column: the first day of the row's month.
TABLE_SCHEMA = T.StructType(CURRENT_SCHEMA.fields + [T.StructField("raw_feature", T.StringType()), T.StructField("month", T.DateType())])


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.current_sheets(read_table(spark, data_dir, "air_readings"), cluster_by_day=True)


def current_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sheets computed from all deliveries (no table written)."""
    return S.current_sheets(read_table(spark, data_dir, "air_readings"))


def upsert_current_sheets(spark: SparkSession, incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge raw sheet rows into the current table at ``table_path`` (Parquet,
    partitioned by month). Only the months present in ``incoming`` are read and
    rewritten (dynamic partition overwrite); merging the same rows again leaves
    the table unchanged. Returns the quarantined rows of ``incoming``.

    Months rather than days: corrections arrive up to about six weeks late, so a
    load touches two or three months either way, while daily folders would
    multiply the file count thirty-fold. Rows are range-partitioned on
    (month, station_id, day), so a month's rows spread over many tasks and each
    task writes few files."""
    quarantine = S.quarantined_sheet_rows(incoming)
    month = F.trunc(F.col("day"), "month")
    if path_exists(spark, table_path):
        touched = (
            S.tag_sheet_rows(incoming).where(F.col("canon").isNotNull() & F.col("day").isNotNull())
            .select(month.alias("month")).distinct()
        )
        existing = spark.read.schema(TABLE_SCHEMA).parquet(table_path).join(touched, "month", "left_semi")
        merged = S.merge_current(existing, incoming)
    else:
        merged = S.current_sheets(incoming, keep_raw=True)
    # cut lineage: the table being rewritten is also an input of the merge
    merged = (
        merged.select(*CURRENT_SCHEMA.fieldNames(), "raw_feature", month.alias("month"))
        .repartitionByRange("month", "station_id", "day")
        .checkpoint(eager=True)
    )
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(table_path)
    )
    return quarantine


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*CURRENT_SCHEMA.fieldNames())


def sheet_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every delivery of ``air_readings`` into the keyed current table and
    return the table."""
    base = job_dir(spark, "sheet_current", data_dir)
    table = f"{base}/current"
    bad = upsert_current_sheets(spark, read_table(spark, data_dir, "air_readings"), table)
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return read_current_table(spark, table)


def hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_readings(current_sheet_rows(spark, data_dir))


def repaired_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.repaired_hourly_readings(hourly_readings(spark, data_dir))


def hourly_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_feature_vectors(_current(spark, data_dir))


def forecast_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sliding_windows(hourly_feature_vectors(spark, data_dir))


def valid_forecast_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.valid_windows(forecast_training_windows(spark, data_dir))


def forecast_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.design_matrix(valid_forecast_windows(spark, data_dir))


def sheet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sheet_quality(read_table(spark, data_dir, "air_readings"))


def model_path(spark: SparkSession, data_dir: str) -> str:
    return f"{job_dir(spark, 'forecast', data_dir)}/model"


def train_forecaster(spark: SparkSession, data_dir: str, path: str | None = None,
                     l2: float = DEFAULT_L2):
    """Fit on all valid windows and save the model; returns the fitted model."""
    windows = valid_forecast_windows(spark, data_dir).persist()
    try:
        model = fit_forecaster(windows, l2)
    finally:
        windows.unpersist()
    save_forecaster(model, path or model_path(spark, data_dir))
    return model


def forecast_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forecaster; return its 163 terms (intercept, feature x lag).

    Sheet rows of unknown features take no part; they are written to the job's quarantine folder."""
    raw = read_table(spark, data_dir, "air_readings")
    unknown = raw.where(canonical_feature(F.col("feature")).isNull())
    unknown.write.mode("overwrite").parquet(f"{job_dir(spark, 'forecast', data_dir)}/quarantine")
    model = train_forecaster(spark, data_dir)
    return as_forecaster(model).terms(spark)


def saved_forecaster(spark: SparkSession, data_dir: str):
    path = model_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        train_forecaster(spark, data_dir, path)
    return load_forecaster(path)


def forecast_training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE of the fitted forecaster and of the last-reading baseline, per station
    and (station_id NULL) over all stations, from one rollup pass."""
    model = saved_forecaster(spark, data_dir)
    windows = valid_forecast_windows(spark, data_dir)
    scored = windows.select(
        "station_id",
        F.pow(model.predict(F.col("features")) - F.col("label"), 2).alias("se"),
        F.pow(F.get(F.col("features"), LAST_TARGET_INDEX) - F.col("label"), 2).alias("base_se"),
    )
    return scored.rollup("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("se").alias("mse"),
        F.avg("base_se").alias("baseline_mse"),
    )


def forecast_batches(spark: SparkSession, data_dir: str, size: int = 64, seed: int = 0) -> DataFrame:
    windows = valid_forecast_windows(spark, data_dir).select("station_id", "target_ts")
    return assign_batches(windows, ["station_id", "target_ts"], size, seed, drop_last=True)


def scoring_block_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.block_vectors(read_table(spark, data_dir, "forecast_blocks"))


def score_blocks(blocks: DataFrame, model) -> DataFrame:
    """Forecast per block: intercept + weights . features, NULL readings as 0."""
    vec = S.block_vectors(blocks)
    return vec.select(F.col("block_id").alias("id"), model.predict(F.col("features")).alias("value"))


def block_order(id_col: str = "id"):
    return F.regexp_extract(F.col(id_col), r"(\d+)$", 1).cast("bigint")


def forecast_score_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every block with the saved model and write ``id,value`` CSV in block order."""
    model = saved_forecaster(spark, data_dir)
    scored = score_blocks(read_table(spark, data_dir, "forecast_blocks"), model)
    out = out_path or f"{job_dir(spark, 'forecast', data_dir)}/predictions_csv"
    write_predictions_csv(scored, out, block_order())
    return scored


def forecast_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and read its ``id,value`` CSV back: the file a
    downstream consumer receives, with the header and the column types checked."""
    out = f"{job_dir(spark, 'forecast', data_dir)}/predictions_csv"
    forecast_score_job(spark, data_dir, out)
    return read_predictions_csv(spark, out, "id string, value double")
