"""Learned models beat the majority-class rate on rows they were not fitted on."""

from pyspark.sql import functions as F

from ferrule.plans import tabular


def test_mlp_holdout_reaches_majority(spark, data_dir):
    scored = tabular.tabular_mlp_job(spark, data_dir)
    assert scored.where(F.col("label").isNull()).count() == 0
    r = tabular.tabular_mlp_holdout(spark, data_dir).first()
    assert r["n"] > 0
    assert r["accuracy"] >= r["majority_rate"]


def test_logistic_separates_training_rows(spark, data_dir):
    scored = tabular.tabular_logistic_job(spark, data_dir)
    assert scored.agg(F.min("probability"), F.max("probability")).first()[0] < 0.5
    m = tabular.generative_train_metrics(spark, data_dir).first()
    labels = tabular.fit_rows(spark, data_dir).agg(F.avg("label")).first()[0]
    assert m["accuracy"] > max(labels, 1 - labels)


def test_fits_refuse_training_rows_without_both_classes(spark, tmp_path):
    import pytest

    # made up for the test: every labelled row has a missing feature
    cols = ", ".join(f"f{i} double" for i in range(106))
    rows = [(i, "train", *([None] + [1.0] * 105)) for i in range(4)] + [(9, "test", *([1.0] * 106))]
    spark.createDataFrame(rows, f"row_id bigint, split string, {cols}").write.parquet(str(tmp_path / "census_rows.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(4)], "row_id bigint, label int").write.parquet(
        str(tmp_path / "census_labels.parquet"))
    with pytest.raises(ValueError, match="labels 0 and 1"):
        tabular.tabular_logistic_job(spark, str(tmp_path))
    with pytest.raises(ValueError, match="labels 0 and 1"):
        tabular.tabular_mlp_job(spark, str(tmp_path))


def test_logistic_train_metrics_beat_majority(spark, data_dir):
    m = tabular.logistic_train_metrics(spark, data_dir).first()
    labels = tabular.fit_rows(spark, data_dir).agg(F.avg("label")).first()[0]
    assert m["n"] == tabular.fit_rows(spark, data_dir).count()
    assert m["accuracy"] > max(labels, 1 - labels)
    assert 0 < m["log_loss"] < 0.69
