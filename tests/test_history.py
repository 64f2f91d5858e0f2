"""Gap estimates, window changes and the backtest against their own laws."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.config import job_dir
from ferrule.functions.readings import FEATURES, TARGET_INDEX
from ferrule.models.forecaster import as_forecaster, fit_forecaster
from ferrule.plans import air_history, forecast


def test_gap_estimates_follow_the_saved_weights(spark, small_dir):
    got = {(r.station_id, r.ts): r for r in air_history.pm25_gap_fill(spark, small_dir).collect()}
    model = forecast.saved_forecaster(spark, small_dir)
    hours = {(r.station_id, r.ts): r for r in forecast.hourly_feature_vectors(spark, small_dir).collect()}
    days = forecast.current_sheet_rows(spark, small_dir).groupBy("station_id").agg(F.min("day").alias("a"), F.max("day").alias("b")).collect()
    sound = lambda r: r is not None and r.complete and 2 < r.readings[TARGET_INDEX] <= 100
    want = {}
    for d in days:
        for k in range(24 * ((d.b - d.a).days + 1)):
            ts = dt.datetime.combine(d.a, dt.time()) + dt.timedelta(hours=k)
            own = hours.get((d.station_id, ts))
            value = own.readings[TARGET_INDEX] if own else None
            past = [hours.get((d.station_id, ts - dt.timedelta(hours=h))) for h in range(9, 0, -1)]
            if not (value is not None and 2 < value <= 100) and all(map(sound, past)):
                x = [p.readings[f] for f in range(18) for p in past]
                want[d.station_id, ts] = (value, model.intercept + sum(w * v for w, v in zip(model.weights, x)))
    assert got.keys() == want.keys() and want
    assert all(got[k].reading == v and abs(got[k].estimate - e) < 1e-6 for k, (v, e) in want.items())


def test_changes_turn_saved_windows_into_current_ones(spark):
    schema = "station_id long, target_ts timestamp_ntz, features array<double>, label double"
    ts = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    saved = spark.createDataFrame([(1, ts[0], [1.0], 5.0), (1, ts[1], [1.0], 5.0), (1, ts[2], [1.0], 5.0)], schema)
    current = spark.createDataFrame([(1, ts[0], [1.0], 5.0), (1, ts[1], [2.0], 5.0), (1, ts[3], [1.0], 6.0)], schema)
    got = {(r.target_ts.hour, r.change, r.label) for r in air_history.window_changes(saved, current).collect()}
    assert got == {(1, "changed", 5.0), (2, "removed", None), (3, "added", 6.0)}


def test_backtest_trains_on_earlier_months_only(spark, data_dir):
    rows = air_history.forecast_backtest(spark, data_dir).orderBy("month").collect()
    assert sum(r.n_test for r in rows) == forecast.valid_forecast_windows(spark, data_dir).count()
    assert [r.n_train for r in rows] == [sum(x.n_test for x in rows[:i]) for i in range(len(rows))]
    assert rows[0].mse is None and all(r.mse < r.baseline_mse for r in rows if r.n_train >= 1000)
    windows = forecast.valid_forecast_windows(spark, data_dir)
    last = rows[-1]
    own = fit_forecaster(windows.where(F.col("target_ts") < F.lit(last.month)))
    error = F.avg(F.pow(as_forecaster(own).predict(F.col("features")) - F.col("label"), 2))
    assert last.mse == pytest.approx(windows.where(F.col("target_ts") >= F.lit(last.month)).agg(error).first()[0], rel=1e-6)


def test_day_ahead_matches_separate_fits(spark, data_dir):
    hours = {(r.station_id, r.ts): r.readings for r in forecast.hourly_feature_vectors(spark, data_dir).collect() if r.complete and 2 < r.readings[TARGET_INDEX] <= 100}
    later = lambda ts, h: ts + dt.timedelta(hours=h)
    windows = {}
    for station, ts in hours:
        past = [hours.get((station, later(ts, h))) for h in range(-8, 1)]
        if all(past):
            windows[station, ts] = np.array(past).T.ravel().tolist()
    got = {(r.station_id, r.lead): r for r in air_history.pm25_day_ahead(spark, data_dir).collect()}
    stations = {s for s, _ in windows}
    assert got.keys() == {(s, k) for s in stations for k in range(1, 25)}
    for k in (1, 24):
        pairs = [(later(ts, k), x, hours[s, later(ts, k)][TARGET_INDEX]) for (s, ts), x in windows.items() if (s, later(ts, k)) in hours]
        month = max(ts for ts, _, _ in pairs).replace(day=1, hour=0)
        test = [p for p in pairs if p[0] >= month]
        fit = lambda some: as_forecaster(fit_forecaster(spark.createDataFrame([(x, y) for _, x, y in some], "features array<double>, label double")))
        guess = lambda model, x: model.intercept + np.dot(model.weights, x)
        whole, earlier = fit(pairs), fit([p for p in pairs if p[0] < month])
        for s in stations:
            latest = max(ts for station, ts in windows if station == s)
            r = got[s, k]
            assert (r.ts, r.test_pairs) == (later(latest, k), len(test))
            assert r.estimate == pytest.approx(guess(whole, windows[s, latest]), abs=1e-5)
            assert r.rmse == pytest.approx(np.sqrt(np.mean([(guess(earlier, x) - y) ** 2 for _, x, y in test])), rel=1e-5)
            assert r.baseline_rmse == pytest.approx(np.sqrt(np.mean([(x[9 * TARGET_INDEX + 8] - y) ** 2 for _, x, y in test])), rel=1e-9)
    assert spark.read.parquet(f"{job_dir(spark, 'forecast_day_ahead', data_dir)}/models").count() == 24


def test_day_ahead_without_windows_or_futures(spark, tmp_path):
    readings = [10.0] * 18
    rows = [(1, dt.datetime(2024, 2, 28, 20) + dt.timedelta(hours=h), readings, True) for h in range(9)]
    vectors = spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, readings array<double>, complete boolean")
    got = air_history.day_ahead(air_history.windows_with_futures(vectors), str(tmp_path / "one")).orderBy("lead").collect()
    assert [(r.lead, r.estimate, r.test_pairs, r.rmse, r.baseline_rmse) for r in got] == [(k, None, 0, None, None) for k in range(1, 25)]
    assert got[0].ts == dt.datetime(2024, 2, 29, 5)
    assert air_history.day_ahead(air_history.windows_with_futures(vectors.limit(8)), str(tmp_path / "none")).count() == 0


def test_outages_are_the_longest_unusable_stretches(spark, data_dir):
    current = forecast.current_sheet_rows(spark, data_dir)
    raw = {(r.station_id, r.feature, r.ts): r for r in forecast.hourly_readings(spark, data_dir).collect()}
    repaired = {(r.station_id, r.feature, r.ts) for r in forecast.repaired_hourly_readings(spark, data_dir).where("repaired").collect()}

    def usable(key):
        r = raw.get(key)
        return bool(r and r.raw and r.raw.strip() and r.value is not None and key not in repaired and (key[1] != "PM2.5" or 2 < r.value <= 100))

    want = set()
    for d in current.groupBy("station_id").agg(F.min("day").alias("a"), F.max("day").alias("b")).collect():
        hours = [dt.datetime.combine(d.a, dt.time()) + dt.timedelta(hours=h) for h in range(24 * ((d.b - d.a).days + 1))]
        for feature in FEATURES:
            start = None
            for i, ts in enumerate([*hours, None]):
                if ts and not usable((d.station_id, feature, ts)):
                    start = i if start is None else start
                elif start is not None:
                    want.add((d.station_id, feature, hours[start], hours[i - 1], i - start, ts is None))
                    start = None
    got = [tuple(r) for r in air_history.sensor_outages(current).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_a_silent_sensor_is_one_outage(spark):
    sheet = lambda day, cell: (7, dt.date(2024, 1, day), "CO", *[cell] * 24, None)
    current = spark.createDataFrame([sheet(1, "0.4"), sheet(3, "NR"), sheet(4, " ")], forecast.CURRENT_SCHEMA)
    got = air_history.sensor_outages(current)
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    assert {tuple(r)[2:] for r in got.where("feature = 'CO'").collect()} == {(at(2, 0), at(2, 23), 24, False), (at(4, 0), at(4, 23), 24, True)}
    assert {tuple(r)[2:] for r in got.where("feature <> 'CO'").collect()} == {(at(1, 0), at(4, 23), 96, True)} and got.count() == 19
    assert air_history.sensor_outages(current.limit(0)).count() == 0
