"""Jobs on the whole history of the station sheets: gap estimates, late corrections, a backtest,
forecasts a day ahead and sensor outages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.config import job_dir
from ferrule.functions.readings import FEATURES, TARGET, TARGET_INDEX, cell_kind, parse_reading, was_repaired
from ferrule.models.forecaster import Forecaster, repeat_reading, window_moments
from ferrule.operators import sheets as S
from ferrule.plans import forecast
from ferrule.sources.tables import read_table


def _plausible(pm25):
    return F.coalesce((pm25 > 2) & (pm25 <= 100), F.lit(False))


def _month(ts):
    """Months since year 0."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def fill_gaps(current: DataFrame, model: Forecaster) -> DataFrame:
    """Estimate PM2.5 wherever it is missing or implausible and the nine hours before are sound.

    current holds current sheet rows. A station's hours run from its first to its last day.
    Returns station_id, ts, reading (as it stands, may be null) and estimate. Estimates never
    feed later ones. Each gap fetches its nine earlier hours, so the work beyond one join
    follows the number of gaps.
    """
    vectors = S.hourly_feature_vectors(current)
    days = current.groupBy("station_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    hours = days.select("station_id", F.explode(F.sequence("first", "last")).alias("day")).select(
        "station_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.timestamp_add("HOUR", h, F.col("day").cast("timestamp_ntz")))).alias("ts")
    )
    readings = vectors.select("station_id", "ts", F.get("readings", TARGET_INDEX).alias("reading"))
    gaps = hours.join(readings, ["station_id", "ts"], "left").where(~_plausible(F.col("reading")))
    sound = vectors.where(F.col("complete") & _plausible(F.get("readings", TARGET_INDEX))).select("station_id", F.col("ts").alias("hour"), "readings")
    wanted = gaps.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(S.WINDOW)))).withColumn("hour", F.timestamp_add("HOUR", -F.col("lag"), F.col("ts")))
    before = wanted.join(sound, ["station_id", "hour"]).groupBy("station_id", "ts").agg(
        F.first("reading").alias("reading"), F.sort_array(F.collect_list(F.struct("hour", "readings"))).alias("past")
    )
    n_features = F.size(F.col("past")[0]["readings"])
    features = F.flatten(F.transform(F.sequence(F.lit(0), n_features - 1), lambda f: F.transform("past", lambda x: F.get(x["readings"], f))))
    return before.where(F.size("past") == S.WINDOW).select("station_id", "ts", "reading", model.predict(features).alias("estimate"))


def pm25_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap estimates by the saved forecaster, which is trained first if none is saved."""
    return fill_gaps(forecast.current_sheet_rows(spark, data_dir), forecast.saved_forecaster(spark, data_dir))


def window_changes(saved: DataFrame, current: DataFrame) -> DataFrame:
    """What turns the saved training windows into the current ones: added, removed and changed windows."""
    key = ["station_id", "target_ts"]
    old = saved.select(*key, F.struct("features", "label").alias("old"))
    both = old.join(current.select(*key, F.struct("features", "label").alias("new")), key, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*key, change.alias("change"), "new.features", "new.label")


def forecast_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training windows as they were two days after the last observed day and as
    they are with all later corrections; return the windows that differ."""
    raw = read_table(spark, data_dir, "air_readings")
    as_of = S.tag_sheet_rows(raw).agg(F.date_add(F.max("day"), 2)).first()[0]
    early = raw.where(F.col("loaded_at") < F.lit(as_of).cast("timestamp_ntz"))
    base = job_dir(spark, "forecast_windows", data_dir)
    for name, rows in (("saved", early), ("current", raw)):
        vectors = S.hourly_feature_vectors(S.current_sheets(rows, cluster_by_day=True))
        S.valid_windows(S.sliding_windows(vectors)).write.mode("overwrite").parquet(f"{base}/{name}")
    return window_changes(spark.read.parquet(f"{base}/saved"), spark.read.parquet(f"{base}/current"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, the error of a forecaster fitted on all earlier months, next to
    that of repeating the last reading. One scan of the windows gives each month's moments;
    a training set's are the sum of the earlier ones."""
    windows = forecast.valid_forecast_windows(spark, data_dir)
    moments = window_moments(windows.select("features", F.array("label").alias("labels"), F.array(_month("target_ts")).alias("groups")))
    rows, seen = [], None
    for (_, month), own in sorted(moments.items()):
        last = repeat_reading(forecast.LAST_TARGET_INDEX, len(own.products) - 2)
        mse = own.mean_squared_error(seen.fit()) if seen else None
        rows.append((dt.date(month // 12, month % 12 + 1, 1), seen.n if seen else 0, own.n, mse, own.mean_squared_error(last)))
        seen = seen + own if seen else own
    return spark.createDataFrame(rows, "month date, n_train long, n_test long, mse double, baseline_mse double")


LEADS = 24


def windows_with_futures(vectors: DataFrame) -> DataFrame:
    """Every stretch of nine sound hours with PM2.5 in each of the 24 hours that follow.

    An hour is sound if it is complete and its PM2.5 plausible. Returns station_id, ts (the last
    of the nine hours), features in the order of the training windows, and labels, NULL where the
    hour isn't sound. As with the training windows, hours are grouped by day, here with the last
    eight hours of the day before and the PM2.5 of the day after, so no group has over 56 hours."""
    pm25 = F.get("readings", TARGET_INDEX)
    hour = F.hour("ts")
    place = lambda days, offset, readings: F.struct(F.date_add(F.to_date("ts"), days).alias("day"), offset.alias("offset"), readings.alias("readings"))
    nothing = F.lit(None).cast("array<double>")
    places = F.array(
        place(0, hour, F.col("readings")), place(-1, hour + 24, nothing), F.when(hour > 24 - S.WINDOW, place(1, hour - 24, F.col("readings"))),
    )
    placed = vectors.where(F.col("complete") & _plausible(pm25)).select("station_id", pm25.alias("pm25"), F.explode(F.filter(places, F.isnotnull)).alias("p"))
    days = placed.groupBy("station_id", "p.day").agg(
        F.map_from_entries(F.collect_list(F.struct("p.offset", F.struct("p.readings", "pm25")))).alias("hours")
    )
    at = lambda offset: F.try_element_at("hours", offset)
    past = lambda h: F.transform(F.sequence(h - S.WINDOW + 1, h), lambda o: at(o)["readings"])
    ends = days.select("station_id", "day", "hours", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).withColumn("past", past(F.col("hour")))
    by_feature = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(FEATURES) - 1)), lambda f: F.transform("past", lambda x: F.get(x, f))))
    return ends.where(F.forall("past", F.isnotnull)).select(
        "station_id", F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz")).alias("ts"), by_feature.alias("features"),
        F.transform(F.sequence(F.lit(1), F.lit(LEADS)), lambda k: at(F.col("hour") + k)["pm25"]).alias("labels"),
    )


def day_ahead(windows: DataFrame, models_path: str) -> DataFrame:
    """Forecasts for the 24 hours after each station's latest window, and the error to expect.

    One model a lead, fitted on all windows of windows_with_futures and saved in models_path as
    (lead, intercept, weights). The errors are those of models fitted without the lead's latest
    month, on that month. Two light scans find the months and add up the moments."""
    spark = windows.sparkSession
    months = F.transform(F.sequence(F.lit(1), F.lit(LEADS)), lambda k: _month(F.timestamp_add("HOUR", k, F.col("ts"))))
    rows = windows.withColumn("months", months).persist()
    latest = rows.agg(*(F.max(F.when(F.get("labels", k).isNotNull(), F.get("months", k))).alias(str(k)) for k in range(LEADS))).first()
    in_latest = F.zip_with("months", F.array(*map(F.lit, latest)).cast("array<int>"), lambda month, last: F.coalesce((month == last).cast("int"), F.lit(0)))
    moments = window_moments(rows.withColumn("groups", in_latest))
    models, errors = [], []
    for k in range(LEADS):
        earlier, test = moments.get((k, 0)), moments.get((k, 1))
        models.append((earlier + test if earlier else test).fit() if test else None)
        last = test and repeat_reading(forecast.LAST_TARGET_INDEX, len(test.products) - 2)
        errors.append((k + 1, test.n if test else 0, test.mean_squared_error(earlier.fit()) ** 0.5 if test and earlier else None, test.mean_squared_error(last) ** 0.5 if test else None))
    fitted = [(k + 1, m.intercept, m.weights) for k, m in enumerate(models) if m]
    spark.createDataFrame(fitted, "lead int, intercept double, weights array<double>").coalesce(1).write.mode("overwrite").parquet(models_path)
    now = rows.groupBy("station_id").agg(F.max_by("features", "ts").alias("features"), F.max("ts").alias("ts")).checkpoint()
    rows.unpersist()
    saved = spark.read.parquet(models_path)
    leads = spark.createDataFrame(errors, "lead int, test_pairs long, rmse double, baseline_rmse double").join(saved, "lead", "left")
    product = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.col("intercept"), lambda a, b: a + b)
    # each station needs every lead: 24 rows of models, however many stations there are
    return now.withColumn("lead", F.explode(F.sequence(F.lit(1), F.lit(LEADS)))).join(F.broadcast(leads), "lead").select(
        "station_id", "lead", F.timestamp_add("HOUR", F.col("lead"), F.col("ts")).alias("ts"), product.alias("estimate"), "test_pairs", "rmse", "baseline_rmse"
    )


def pm25_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 of the next 24 hours at every station; the models are saved in the job's folder."""
    windows = windows_with_futures(forecast.hourly_feature_vectors(spark, data_dir))
    return day_ahead(windows, f"{job_dir(spark, 'forecast_day_ahead', data_dir)}/models")


def sensor_outages(current: DataFrame) -> DataFrame:
    """Every longest stretch of hours in which a sensor gave no usable reading.

    current holds current sheet rows. A reading is unusable if it is absent, blank or unreadable, if
    a repair rule changes it, or if it is an implausible PM2.5. A station's hours run from its first
    to its last day. Outages are the gaps between usable stretches, so days without a sheet need no
    rows of their own. A sensor's series has at most 12 stretches a day to sort."""
    sound = lambda cell: (cell_kind(cell) != "blank") & parse_reading(cell).isNotNull() & ~was_repaired(F.col("feature"), parse_reading(cell)) & (
        (F.col("feature") != TARGET) | _plausible(parse_reading(cell))
    )
    usable = current.select("station_id", "feature", F.col("day").cast("timestamp_ntz").alias("day"), F.transform(F.array(*S.HOUR_COLS), sound).alias("ok"))
    ok = lambda hour: F.coalesce(F.get("ok", hour), F.lit(False))
    edges = lambda step: F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: ok(h) & ~ok(h + step))
    after = lambda hours, ts: F.timestamp_add("HOUR", hours, ts)
    stretches = usable.select("station_id", "feature", "day", F.inline(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last")))).select(
        "station_id", "feature", after(F.col("first"), F.col("day")).alias("first"), after(F.col("last"), F.col("day")).alias("last"), F.lit(False).alias("ongoing")
    )
    # the hours just before and after a station's time stand for usable ones
    days = current.groupBy("station_id").agg(F.min("day").cast("timestamp_ntz").alias("from"), F.max("day").cast("timestamp_ntz").alias("to"))
    bound = lambda ts, ongoing: F.struct(ts.alias("first"), ts.alias("last"), F.lit(ongoing).alias("ongoing"))
    bounds = days.withColumn("feature", F.explode(F.array(*map(F.lit, FEATURES)))).select(
        "station_id", "feature", F.inline(F.array(bound(after(F.lit(-1), F.col("from")), False), bound(after(F.lit(24), F.col("to")), True)))
    )
    before = F.lag("last").over(Window.partitionBy("station_id", "feature").orderBy("first"))
    gaps = stretches.unionByName(bounds).withColumn("before", before).withColumn("hours", F.timestamp_diff("HOUR", F.col("before"), F.col("first")) - 1)
    return gaps.where(F.col("hours") > 0).select(
        "station_id", "feature", after(F.lit(1), F.col("before")).alias("start_ts"), after(F.lit(-1), F.col("first")).alias("end_ts"), "hours", "ongoing"
    )


def sensor_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor of each station gave no usable reading, and for how long."""
    return sensor_outages(forecast.current_sheet_rows(spark, data_dir))
