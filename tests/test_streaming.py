"""Streaming jobs end with the same rows as their batch forms."""

import pytest

from compare import rows
from ferrule.plans import faces, forecast
from ferrule.streaming import blocks, sheets
from ferrule.streaming import faces as face_stream

PAIRS = [
    ("sheets", sheets.sheet_stream_upsert, forecast.sheet_current_upsert),
    ("blocks", blocks.forecast_stream_scoring, forecast.forecast_score_job),
    ("faces", face_stream.face_stream_ingest, faces.face_image_ingest),
]


@pytest.mark.parametrize("stream_job,batch_job", [p[1:] for p in PAIRS], ids=[p[0] for p in PAIRS])
def test_stream_equals_batch(spark, small_dir, stream_job, batch_job):
    want = batch_job(spark, small_dir)
    got = stream_job(spark, small_dir)
    cols = want.columns
    assert rows(got.select(*cols).toPandas(), cols) == rows(want.toPandas(), cols)


def test_forecast_csv_round_trip(spark, small_dir):
    want = forecast.forecast_score_job(spark, small_dir)
    got = forecast.forecast_predictions_csv(spark, small_dir)
    assert got.columns == ["id", "value"]
    assert rows(got.toPandas(), ["id", "value"]) == rows(want.toPandas(), ["id", "value"])


def test_face_csv_round_trip(spark, small_dir):
    want = faces.face_classifier_job(spark, small_dir).withColumnRenamed("image_id", "id")
    got = faces.face_predictions_csv(spark, small_dir)
    assert rows(got.toPandas(), ["id", "label"]) == rows(want.toPandas(), ["id", "label"])
