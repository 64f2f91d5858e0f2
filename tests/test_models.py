"""Fitted models and graphs against independent NumPy computations."""

import os

import numpy as np
import pandas as pd
import pytest

from ferrule.models import gaussian as G
from ferrule.models.forecaster import Forecaster, fit_forecaster
from ferrule.plans import forecast, tabular


def test_gaussian_discriminant_matches_numpy(spark, small_dir):
    stats = tabular.training_stats(spark, small_dir)
    rows = tabular.fit_rows(spark, small_dir).select(tabular.scaled_array(stats).alias("features"), "label")
    model = G.fit_gaussian(rows, "features", "label", 106)
    pdf = rows.toPandas()
    x = np.stack(pdf["features"].to_numpy())
    y = pdf["label"].to_numpy()
    x0, x1 = x[y == 0], x[y == 1]
    mu0, mu1 = x0.mean(0), x1.mean(0)
    sigma = ((x0 - mu0).T @ (x0 - mu0) + (x1 - mu1).T @ (x1 - mu1)) / len(x)
    p = np.linalg.pinv(sigma, rcond=1e-10, hermitian=True)
    w = p @ (mu1 - mu0)
    b = -0.5 * mu1 @ p @ mu1 + 0.5 * mu0 @ p @ mu0 + np.log(len(x1) / len(x0))
    logit_spark = x @ np.asarray(model.w) + model.b
    logit_np = x @ w + b
    np.testing.assert_allclose(logit_spark, logit_np, rtol=1e-6, atol=1e-6)


def test_forecaster_matches_normal_equations(spark, data_dir):
    windows = forecast.valid_forecast_windows(spark, data_dir).persist()
    model = fit_forecaster(windows, l2=0.0)
    pdf = windows.toPandas()
    x = np.stack(pdf["features"].to_numpy())
    y = pdf["label"].to_numpy()
    design = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    np.testing.assert_allclose(design @ np.r_[model.intercept, model.coefficients.toArray()], design @ coef,
                               rtol=1e-4, atol=1e-4)


def test_windows_match_brute_force(spark, data_dir):
    vectors = forecast.hourly_feature_vectors(spark, data_dir).toPandas()
    got = forecast.forecast_training_windows(spark, data_dir).toPandas()
    ok = vectors[vectors["complete"]]
    by_key = {(r.station_id, pd.Timestamp(r.ts)): np.asarray(r.readings, dtype=float)
              for r in ok.itertuples()}
    want = {}
    for (s, t), v in by_key.items():
        past = [by_key.get((s, t - pd.Timedelta(hours=9 - k))) for k in range(9)]
        if any(p is None for p in past):
            continue
        want[(s, t)] = (np.stack(past, axis=1).reshape(-1), v[9])
    assert len(got) == len(want)
    for r in got.itertuples():
        feats, label = want[(r.station_id, pd.Timestamp(r.target_ts))]
        np.testing.assert_allclose(np.asarray(r.features, dtype=float), feats, equal_nan=True)
        assert (np.isnan(label) and r.label is None) or r.label == pytest.approx(label)


def test_model_terms_take_no_python_worker(spark):
    terms = Forecaster(0.5, [float(i) for i in range(162)]).terms(spark)
    assert "ExistingRDD" not in terms._jdf.queryExecution().executedPlan().toString()
    rows = terms.collect()
    assert terms.dtypes == [("term", "string"), ("lag", "int"), ("weight", "double")] and len(rows) == 163
    assert tuple(rows[0]) == ("intercept", None, 0.5) and [r.weight for r in rows[1:]] == [float(i) for i in range(162)]
    assert [r.lag for r in rows[1:10]] == list(range(9, 0, -1))
