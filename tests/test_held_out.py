"""Models judged on rows that they never saw."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.models import gaussian as G
from ferrule.plans import faces, tabular


def census_like(spark, n, seed=0):
    """Invented rows of 106 features, all but the five numeric ones 0 or 1; the label depends on three of them."""
    rng = np.random.default_rng(seed)
    numeric = np.isin(tabular.FEATURE_COLS, tabular.SCALED)
    x = np.where(numeric, rng.normal(50, 3, (n, len(numeric))), rng.random((n, len(numeric))) < 0.3)
    y = (x[:, 0] + x[:, 3] - 3 * x[:, 10] + rng.normal(size=n) > 100).astype(int)
    return x, y, spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, y))], "row_id long, features array<double>, label int")


def test_moments_of_folds_give_the_direct_fit(spark):
    x, y, rows = census_like(spark, 700)
    folded = rows.withColumn("fold", (F.col("row_id") % 3 - 1).cast("int"))
    d, centre = x.shape[1], x.mean(axis=0).round()
    moments = G.fold_moments(folded, "features", "label", "fold", 2, centre)
    fitted = (moments[0] + moments[1] + moments[2] - moments[1]).fit(-centre, np.ones(d))
    direct = G.fit_gaussian(folded.where("fold <> 1"), "features", "label", d)
    assert np.allclose(fitted.w, direct.w, atol=1e-8) and fitted.b == pytest.approx(direct.b, abs=1e-6)
    seen = x[np.arange(700) % 3 != 2]
    mean, deviation = (moments[0] + moments[2]).spread()
    assert np.allclose(mean + centre, seen.mean(axis=0)) and np.allclose(deviation, seen.std(axis=0))


def test_three_classifiers_are_compared_on_the_same_folds(spark):
    _, y, rows = census_like(spark, 1202)
    got = {(r.method, r.fold): r for r in tabular.compare_models(rows, hidden=30).collect()}
    assert len(got) == 12
    for k in range(4):
        own = y[300 * k : 300 * (k + 1)]
        for method in ("generative", "logistic", "mlp"):
            r = got[method, k]
            assert (r.n_train, r.n_holdout) == (902, 300)
            assert r.majority_rate == pytest.approx(max(own.mean(), 1 - own.mean()))
            assert r.accuracy > r.majority_rate and r.log_loss > 0


def test_comparison_of_too_few_rows_has_nulls(spark):
    _, _, rows = census_like(spark, 8)
    for some in (rows.limit(0), rows.where("row_id = 1"), rows.withColumn("label", F.lit(1))):
        n = some.count()
        got = tabular.compare_models(some).collect()
        assert len(got) == 12 and {(r.accuracy, r.log_loss) for r in got} == {(None, None)}
        assert {r.majority_rate for r in got} == ({1.0} if n == 8 else {None})


def test_ablation_matches_fits_without_the_columns(spark):
    x, y, rows = census_like(spark, 1202)
    got = {r.first_column: r for r in tabular.ablate_questions(rows).collect()}
    assert len(got) == 14 and {r.n for r in got.values()} == {1200}
    numeric = np.isin(tabular.FEATURE_COLS, tabular.SCALED)
    for first, last in ((None, None), (3, 3), (6, 14)):
        keep = np.array([i for i in range(106) if first is None or not first <= i <= last])
        right, loss = 0, 0.0
        for k in range(4):
            held = np.arange(len(y)) // 300 == k
            mean, scale = (np.where(numeric, v, w) for v, w in ((x[~held].mean(axis=0), 0), (x[~held].std(axis=0), 1)))
            z = ((x - mean) / scale)[:, keep]
            fit, target = z[~held], y[~held]
            means = np.array([fit[target == c].mean(axis=0) for c in (0, 1)])
            model = G.discriminant(np.bincount(target), means, (fit - means[target]).T @ (fit - means[target]) / len(fit))
            p = np.clip(1 / (1 + np.exp(-(z[held] @ model.w + model.b))), 1e-6, 1 - 1e-6)
            right += ((p > 0.5) == y[held]).sum()
            loss -= np.log(np.where(y[held] == 1, p, 1 - p)).sum()
        assert got[first].last_column == last and got[first].accuracy == pytest.approx(right / 1200)
        assert got[first].log_loss == pytest.approx(loss / 1200, rel=1e-6)
    assert got[0].accuracy < got[None].accuracy > got[6].accuracy


def test_ablation_of_too_few_rows_has_nulls(spark):
    _, _, rows = census_like(spark, 8)
    for some, n in ((rows.limit(0), 0), (rows.withColumn("label", F.lit(1)), 8)):
        got = tabular.ablate_questions(some).collect()
        assert len(got) == 14 and {(r.n, r.accuracy, r.log_loss) for r in got} == {(n, None, None)}


def test_audit_doubts_changed_labels(spark):
    """A tenth of invented images gets another class; their labels are believed less."""
    rng = np.random.default_rng(3)
    centres, true = rng.random((7, faces.N_LATENT)), rng.integers(0, 7, 600)
    given = np.where(np.arange(600) % 10 == 0, (true + 3) % 7, true)
    rows = [(i, (centres[t] + rng.normal(0, 0.5, faces.N_LATENT)).tolist(), int(g)) for i, (t, g) in enumerate(zip(true, given))]
    features = spark.createDataFrame(rows, "image_id long, features array<double>, label int")
    got = faces.held_out_predictions(features).toPandas().set_index("image_id")["label_probability"]
    changed = got.index % 10 == 0
    assert len(got) == 600 and got[changed].mean() < 0.5 * got[~changed].mean()
    alone = faces.held_out_predictions(features.limit(1)).collect()
    assert [(r.predicted, r.label_probability) for r in alone] == [(0, 1 / 7)]
    assert faces.held_out_predictions(features.limit(0)).count() == 0


def test_audit_ranks_the_images_of_the_confusion_matrix(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = faces.face_label_audit(spark, folder).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and got["image_id"].is_unique
    assert list(got["image_id"]) == list(got.sort_values(["label_probability", "image_id"])["image_id"])
    counts = {(r.label, r.predicted): r.images for r in faces.face_confusion_matrix(spark, folder).collect() if r.images}
    assert got.groupby(["label", "predicted"]).size().to_dict() == counts


def test_held_out_faces_are_mostly_recognised(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = faces.face_confusion_matrix(spark, folder).toPandas()
    assert len(got) == 49 and (got.groupby("label")["images"].sum() == got.groupby("label")["label_images"].first()).all()
    n = got["images"].sum()
    assert n == faces.face_attach_labels(spark, folder).where("label BETWEEN 0 AND 6").count()
    assert got[got["label"] == got["predicted"]]["images"].sum() > got["label_images"].max() + 0.1 * n


def test_face_validation_beats_the_commonest_expression(spark, monkeypatch):
    monkeypatch.setattr(faces, "PASSES", 3)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    part = faces.face_train_val_split(spark, folder, train_size=500).join(faces.face_attach_labels(spark, folder), "image_id").where("part = 'validation'").toPandas()
    got = faces.face_validation_metrics(spark, folder, train_size=500).first()
    assert got["n"] == len(part) > 200 and got["accuracy"] > part["label"].value_counts(normalize=True).iloc[0]
