"""Records that no job may stumble over or lose."""

from ferrule.config import job_dir
from ferrule.operators.sheets import block_vectors
from ferrule.plans import forecast, tabular


def test_a_block_of_unknown_features_keeps_its_vector(spark):
    hours = ", ".join(f"h{i} string" for i in range(9))
    rows = [("id_0", "NOISE", *"123456789"), ("id_1", " pm2.5 ", *"123456789"), ("id_1", "NOISE", *"123456789")]
    got = {r.block_id: r for r in block_vectors(spark.createDataFrame(rows, f"block_id string, feature string, {hours}")).collect()}
    assert (got["id_0"].missing_features, got["id_0"].null_cells, len(got["id_0"].features)) == (18, 162, 162)
    assert got["id_1"].missing_features == 17


def test_jobs_write_what_they_reject(spark, data_dir):
    checked = tabular.census_input_validation(spark, data_dir)
    kept = spark.read.parquet(f"{job_dir(spark, 'tabular', data_dir)}/quarantine")
    assert 0 < kept.count() == checked.where("NOT valid").count()
    forecast.forecast_train_job(spark, data_dir)
    assert "feature" in spark.read.parquet(f"{job_dir(spark, 'forecast', data_dir)}/quarantine").columns
