"""The current sheet table and scoring blocks: incremental upserts agree with one
merge of all rows, and dirty blocks fold into the training-window layout."""

import tempfile

import pytest

from pyspark.sql import functions as F

from compare import rows
from ferrule.plans import forecast
from ferrule.sources.tables import read_table


def test_upsert_in_batches_and_replay_equals_full_merge(spark, small_dir):
    raw = read_table(spark, small_dir, "air_readings")
    cut = raw.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    early = raw.where(F.unix_micros(F.col("loaded_at").cast("timestamp")) <= cut)
    late = raw.where(F.unix_micros(F.col("loaded_at").cast("timestamp")) > cut)
    table = tempfile.mkdtemp(prefix="sheet-table-") + "/current"
    forecast.upsert_current_sheets(spark, late, table)
    forecast.upsert_current_sheets(spark, early, table)
    forecast.upsert_current_sheets(spark, late, table)  # a replayed load changes nothing
    got = forecast.read_current_table(spark, table)
    want = forecast.current_sheet_rows(spark, small_dir)
    cols = want.columns
    assert rows(got.select(*cols).toPandas(), cols) == rows(want.toPandas(), cols)


def test_block_vectors_fold_dirty_blocks(spark):
    from ferrule.functions.readings import FEATURES
    from ferrule.operators.sheets import block_vectors

    def value(f, k):
        return (k + 1) / 10 + 1 if FEATURES[f] == "SO2" else f + k / 10

    # made up for the test: two scoring blocks with the usual dirt
    rows = []
    for f, name in enumerate(FEATURES):
        cells = [str(value(f, k)) for k in range(9)]
        if name == "NO":
            cells[2] = "12#"
        if name == "RAINFALL":
            cells[0] = "NR"
        rows.append(("id_0", "pm2.5 " if name == "PM2.5" else name, *cells))
        if name != "CO":
            rows.append(("id_1", name, *[str(value(f, k)) for k in range(9)]))
    rows.append(rows[0])  # an exact repeat
    rows.append(("id_0", "FOO", *["1"] * 9))  # an unknown feature
    df = spark.createDataFrame(rows, "block_id string, feature string, " + ", ".join(f"h{k} string" for k in range(9)))
    got = {r["block_id"]: r for r in block_vectors(df).collect()}

    want0 = [value(f, k) for f in range(18) for k in range(9)]
    want0[9 * FEATURES.index("NO") + 2] = 12.0
    want0[9 * FEATURES.index("RAINFALL")] = 0.0
    assert got["id_0"]["features"] == pytest.approx(want0)
    assert (got["id_0"]["missing_features"], got["id_0"]["null_cells"]) == (0, 0)

    co = FEATURES.index("CO")
    feats1 = got["id_1"]["features"]
    assert feats1[9 * co: 9 * co + 9] == [None] * 9
    rest = [v for i, v in enumerate(feats1) if not 9 * co <= i < 9 * co + 9]
    assert rest == pytest.approx([value(f, k) for f in range(18) if f != co for k in range(9)])
    assert (got["id_1"]["missing_features"], got["id_1"]["null_cells"]) == (1, 9)


def test_equal_load_times_and_clock_changes(spark, tmp_path):
    """Made-up deliveries of one cell: the same table in any batching, order and session time zone."""
    from datetime import datetime

    from ferrule.plans import forecast
    from ferrule.sources.tables import SCHEMAS

    def row(feature, value, hour, minute):
        return (1, "2023/03/12", feature, *[value] * 24, datetime(2023, 3, 12, hour, minute))

    rows = [row("pm2.5", "1", 3, 30), row("PM2.5 ", "2", 3, 30), row("PM2.5", "3", 2, 45)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for k, batches in enumerate(([rows], [rows[:1], rows[1:]], [rows[1:], rows[:1]], [rows[2:], rows[:2]])):
            for batch in batches:
                forecast.upsert_current_sheets(spark, spark.createDataFrame(batch, SCHEMAS["air_readings"]), f"{tmp_path}/{k}")
            assert [r.h0 for r in forecast.read_current_table(spark, f"{tmp_path}/{k}").collect()] == ["2"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
