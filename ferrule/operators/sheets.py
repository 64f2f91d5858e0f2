"""Station sheets: merge to the current version, unpivot, repair, pivot and window.

A sheet row holds one feature of one station-day with 24 hourly text cells.
The operators here keep every step keyed and bounded: the merge and the
day-level pivot share one shuffle clustered by (station_id, day), and the
sliding windows are built per (station, day) bucket with the previous day's
last hours copied in, so a station with years of data never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.readings import (
    FEATURES,
    TARGET_INDEX,
    canonical_feature,
    cell_kind,
    feature_index,
    parse_reading,
    repair_reading,
    was_repaired,
)
from ferrule.sources.tables import BLOCK_HOURS, HOURS

HOUR_COLS = [f"h{h}" for h in range(HOURS)]
WINDOW = 9  # hours of history per forecast window
N_FEATURES = len(FEATURES)


def tag_sheet_rows(raw: DataFrame) -> DataFrame:
    """Add ``canon`` (canonical feature name or NULL) and ``day`` (date or NULL)."""
    return raw.withColumn("canon", canonical_feature(F.col("feature"))).withColumn(
        "day", F.try_to_timestamp(F.col("obs_date"), F.lit("yyyy/MM/dd")).cast("date")
    )


def quarantined_sheet_rows(raw: DataFrame) -> DataFrame:
    """Rows whose feature name is unknown or whose date does not parse, with a reason."""
    tagged = tag_sheet_rows(raw)
    return tagged.where(F.col("canon").isNull() | F.col("day").isNull()).select(
        *raw.columns,
        F.when(F.col("canon").isNull(), F.lit("unknown feature"))
        .otherwise(F.lit("bad date"))
        .alias("reason"),
    )


def _latest_per_key(tagged: DataFrame, cluster_by_day: bool, keep_raw: bool = False) -> DataFrame:
    """Keep the greatest ``loaded_at`` per (station_id, day, canon); on a tie the raw
    feature name that sorts first by code points. Exact copies collapse."""
    known = tagged.where(F.col("canon").isNotNull() & F.col("day").isNotNull())
    if cluster_by_day:
        # Cluster once on (station_id, day): the merge below and any later per-day
        # grouping reuse this partitioning instead of shuffling again.
        known = known.repartition("station_id", "day")
    rank = F.struct(
        # time left to a far day: needs no time zone, so a clock change can't reorder deliveries
        (F.expr("TIMESTAMP_NTZ '9999-01-01 00:00:00'") - F.col("loaded_at").cast("timestamp_ntz")).alias("age"),
        F.col("feature").alias("raw_feature"),
        *[F.col(c) for c in HOUR_COLS],
        F.col("loaded_at"),
    )
    best = known.groupBy("station_id", "day", "canon").agg(F.min(rank).alias("best"))
    return best.select(
        "station_id",
        "day",
        F.col("canon").alias("feature"),
        *[F.col(f"best.{c}").alias(c) for c in HOUR_COLS],
        F.col("best.loaded_at").alias("loaded_at"),
        *([F.col("best.raw_feature").alias("raw_feature")] if keep_raw else []),
    )


def current_sheets(raw: DataFrame, cluster_by_day: bool = False, keep_raw: bool = False) -> DataFrame:
    """The current sheet table: one row per (station_id, day, feature).

    The latest loaded version of a key wins; exact re-deliveries change nothing,
    and merging the same rows again in any order or batching gives the same table.
    Cells stay raw text. Unknown feature names are left out (see
    :func:`quarantined_sheet_rows`).
    """
    return _latest_per_key(tag_sheet_rows(raw), cluster_by_day, keep_raw)


def merge_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming raw rows into an existing current table (same result as
    computing :func:`current_sheets` over all rows ever seen). The table holds each
    row's feature name as delivered in ``raw_feature``, which settles ties."""
    as_raw = current.select(
        "station_id",
        F.date_format("day", "yyyy/MM/dd").alias("obs_date"),
        F.col("raw_feature").alias("feature"),
        *HOUR_COLS,
        "loaded_at",
    )
    return current_sheets(as_raw.unionByName(incoming.select(*as_raw.columns)), keep_raw=True)


def hourly_readings(current: DataFrame) -> DataFrame:
    """Unpivot current sheets into one parsed reading per (station_id, ts, feature)."""
    cells = F.posexplode(F.array(*[F.col(c) for c in HOUR_COLS])).alias("hour", "raw")
    return current.select("station_id", "day", "feature", cells).select(
        "station_id",
        F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz")).alias("ts"),
        "feature",
        "raw",
        parse_reading(F.col("raw")).alias("value"),
    )


def repaired_hourly_readings(readings: DataFrame) -> DataFrame:
    """Apply the per-feature sensor repair rules; ``repaired`` marks changed values."""
    return readings.select(
        "station_id",
        "ts",
        "feature",
        repair_reading(F.col("feature"), F.col("value")).alias("value"),
        was_repaired(F.col("feature"), F.col("value")).alias("repaired"),
    )


def _repaired_hours(feature: Column) -> Column:
    """The 24 repaired readings of a sheet row as an array, hour 0 first."""
    return F.transform(
        F.array(*[F.col(c) for c in HOUR_COLS]),
        lambda cell: repair_reading(feature, parse_reading(cell)),
    )


def hourly_feature_vectors(current: DataFrame) -> DataFrame:
    """One 18-value reading vector per (station_id, ts), in :data:`FEATURES` order.

    Built per station-day: the (at most 18) feature rows of a day are grouped once
    and expanded to 24 hourly vectors, which shuffles sheet rows rather than 24x
    as many hourly readings. A missing feature or NULL reading is NULL in place;
    ``complete`` is true when all 18 values are present.
    """
    per_day = current.select(
        "station_id",
        "day",
        F.struct(feature_index(F.col("feature")).alias("f"), _repaired_hours(F.col("feature")).alias("v")).alias("row"),
    )
    days = per_day.groupBy("station_id", "day").agg(
        F.map_from_entries(F.collect_list("row")).alias("m")
    )
    hours = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS - 1)),
        lambda h: F.struct(
            F.timestamp_add("HOUR", h, F.col("day").cast("timestamp_ntz")).alias("ts"),
            F.transform(
                F.sequence(F.lit(0), F.lit(N_FEATURES - 1)),
                lambda f: F.get(F.element_at(F.col("m"), f), h),
            ).alias("readings"),
        ),
    )
    out = days.select("station_id", F.inline(hours))
    return out.withColumn(
        "complete", F.forall("readings", lambda x: x.isNotNull())
    )


def sliding_windows(vectors: DataFrame, width: int = WINDOW, target_index: int = TARGET_INDEX) -> DataFrame:
    """Stride-one supervised windows: hours t-width..t-1 of all features predict
    feature ``target_index`` at hour t.

    A window exists when every hour t-width..t is present and complete; windows
    never bridge a gap but do cross day, month and year ends. ``features`` is
    feature-major, oldest first: index width*f + k holds feature f at hour
    t-(width-k).

    Hours are bucketed by day; each bucket also receives the previous day's last
    ``width`` hours, so each group holds at most 24 + width rows whatever the
    length of a station's series.
    """
    if not 0 < width <= HOURS:
        raise ValueError("width must be between 1 and 24 hours")
    n_feat = N_FEATURES
    ok = vectors.where(F.col("complete")).select(
        "station_id",
        F.col("ts").cast("date").alias("day"),
        F.hour("ts").alias("hour"),
        "readings",
    )
    # own day at offset = hour; late hours also go to the next day at offset hour - 24
    placed = ok.select(
        "station_id",
        "readings",
        F.explode(
            F.when(
                F.col("hour") >= HOURS - width,
                F.array(
                    F.struct(F.col("day").alias("bucket"), F.col("hour").alias("offset")),
                    F.struct(F.date_add("day", 1).alias("bucket"), (F.col("hour") - HOURS).alias("offset")),
                ),
            ).otherwise(F.array(F.struct(F.col("day").alias("bucket"), F.col("hour").alias("offset"))))
        ).alias("p"),
    ).select("station_id", F.col("p.bucket").alias("bucket"), F.col("p.offset").alias("offset"), "readings")
    grouped = placed.groupBy("station_id", "bucket").agg(
        F.map_from_entries(F.collect_list(F.struct("offset", "readings"))).alias("m")
    )

    def window_at(t: Column) -> Column:
        have_all = F.forall(
            F.sequence(t - width, t), lambda o: F.element_at(F.col("m"), o).isNotNull()
        )
        feats = F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.lit(n_feat - 1)),
                lambda f: F.transform(
                    F.sequence(F.lit(0), F.lit(width - 1)),
                    lambda k: F.get(F.element_at(F.col("m"), t - width + k), f),
                ),
            )
        )
        return F.struct(
            F.timestamp_add("HOUR", t, F.col("bucket").cast("timestamp_ntz")).alias("target_ts"),
            F.when(have_all, feats).alias("features"),
            F.get(F.element_at(F.col("m"), t), target_index).alias("label"),
        )

    candidates = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda t: F.element_at(F.col("m"), t).isNotNull()),
        window_at,
    )
    return (
        grouped.select("station_id", F.inline(candidates))
        .where(F.col("features").isNotNull())
        .select("station_id", "target_ts", "features", "label")
    )


def valid_windows(windows: DataFrame, lo: float = 2.0, hi: float = 100.0, width: int = WINDOW,
                  target_index: int = TARGET_INDEX) -> DataFrame:
    """Keep windows whose label and past target readings all lie in (lo, hi].

    Applied to built windows, never to readings first, so a bad reading removes
    only the windows that contain it."""
    start = width * target_index + 1  # 1-based slice start of the target's history
    checked = F.concat(F.slice("features", start, width), F.array(F.col("label")))
    return windows.where(F.forall(checked, lambda x: (x > lo) & (x <= hi)))


def design_matrix(windows: DataFrame) -> DataFrame:
    """Prepend the constant 1.0 to each window: the design vector of the linear fit."""
    return windows.select(
        "station_id",
        "target_ts",
        F.concat(F.array(F.lit(1.0)), F.col("features")).alias("design"),
        "label",
    )


def block_vectors(blocks: DataFrame) -> DataFrame:
    """Fold each 18-row scoring block into one 162-value vector in window layout.

    Exact repeated rows count once; unknown feature names are left out, but their
    block still gets its vector; cells are parsed and repaired as in training. A
    feature without a row gives nine NULLs.
    If two different rows name the same feature, the raw name that sorts first wins.
    """
    cols = [f"h{h}" for h in range(BLOCK_HOURS)]
    tagged = blocks.withColumn("canon", canonical_feature(F.col("feature")))
    rows = tagged.select(
        "block_id",
        F.when(F.col("canon").isNotNull(), F.struct(
            feature_index(F.col("canon")).alias("f"),
            F.col("feature").alias("raw"),
            F.transform(
                F.array(*[F.col(c) for c in cols]),
                lambda cell: repair_reading(F.col("canon"), parse_reading(cell)),
            ).alias("v"),
        )).alias("row"),
    )
    grouped = rows.groupBy("block_id").agg(F.collect_set("row").alias("rows"))
    per_feature = F.transform(
        F.sequence(F.lit(0), F.lit(N_FEATURES - 1)),
        lambda f: F.array_min(F.filter("rows", lambda r: r["f"] == f)),
    )
    nine_nulls = F.array_repeat(F.lit(None).cast("double"), BLOCK_HOURS)
    out = grouped.select("block_id", per_feature.alias("pf")).select(
        "block_id",
        F.flatten(F.transform("pf", lambda r: F.coalesce(r["v"], nine_nulls))).alias("features"),
        F.size(F.filter("pf", lambda r: r.isNull())).alias("missing_features"),
    )
    return out.select(
        "block_id",
        "features",
        "missing_features",
        F.size(F.filter("features", lambda x: x.isNull())).alias("null_cells"),
    )


def sheet_quality(raw: DataFrame) -> DataFrame:
    """Validation report per (station_id, day) over the current sheets.

    Counts arrived features, blank / NR / flagged / unparsable cells, repaired
    readings and superseded deliveries (rows with a known feature name that are
    not the current version, exact duplicates included).
    """
    tagged = tag_sheet_rows(raw).where(F.col("canon").isNotNull() & F.col("day").isNotNull())
    rows = tagged.repartition("station_id", "day")
    current = _latest_per_key(rows, cluster_by_day=False)
    kinds = F.transform(F.array(*[F.col(c) for c in HOUR_COLS]), lambda c: cell_kind(c))
    per_row = current.select(
        "station_id",
        "day",
        "feature",
        kinds.alias("kinds"),
        F.transform(F.array(*[F.col(c) for c in HOUR_COLS]), lambda c: parse_reading(c)).alias("vals"),
    ).select(
        "station_id",
        "day",
        "feature",
        F.size(F.filter("kinds", lambda k: k == "blank")).alias("blank"),
        F.size(F.filter("kinds", lambda k: k == "nr")).alias("nr"),
        F.size(F.filter("kinds", lambda k: k == "flagged")).alias("flagged"),
        F.size(F.filter("vals", lambda v: v.isNull())).alias("bad"),
        F.size(F.filter("vals", lambda v: was_repaired(F.col("feature"), v))).alias("repaired"),
    )
    report = per_row.groupBy("station_id", "day").agg(
        F.count_distinct("feature").cast("int").alias("features_present"),
        F.sum("blank").cast("bigint").alias("blank_cells"),
        F.sum("nr").cast("bigint").alias("nr_cells"),
        F.sum("flagged").cast("bigint").alias("flagged_cells"),
        F.sum("bad").cast("bigint").alias("bad_cells"),
        F.sum("repaired").cast("bigint").alias("repaired_cells"),
    )
    deliveries = rows.groupBy("station_id", "day").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        report.join(deliveries, ["station_id", "day"])
        .select(
            "station_id",
            "day",
            "features_present",
            "blank_cells",
            "nr_cells",
            "flagged_cells",
            "bad_cells",
            "repaired_cells",
            (F.col("n_rows") - F.col("features_present")).cast("bigint").alias("superseded_rows"),
            ((F.col("features_present") == N_FEATURES) & (F.col("bad_cells") == 0)).alias("complete"),
        )
    )
