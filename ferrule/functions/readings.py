"""Parsing and repair of hand-typed sensor cells.

Sheets carry one text cell per hour. Cells can be blank, ``NR`` (no rain), a
number with a trailing flag character, or junk. These expressions turn a cell
into a double and apply the per-feature sensor repair rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 18 sensor features of a station sheet, in the fixed order used by every
# feature vector and forecast window. PM2.5 (index 9) is the forecast target.
FEATURES = (
    "AMB_TEMP", "CH4", "CO", "NMHC", "NO", "NO2", "NOx", "O3", "PM10",
    "PM2.5", "RAINFALL", "RH", "SO2", "THC", "WD_HR", "WIND_DIREC", "WIND_SPEED", "WS_HR",
)
TARGET = "PM2.5"
TARGET_INDEX = FEATURES.index(TARGET)

# Characters that mark a reading as flagged by the station; they are dropped before parsing.
FLAG_CHARS = "#*x"
# A plain decimal number, optionally signed; anything else left after removing flags is unparsable.
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_BLANK = r"^\s*$"


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def canonical_feature(name: Column) -> Column:
    """Trimmed, case-insensitive match of a raw feature name to its canonical spelling.

    Unknown names give NULL, which callers use to quarantine the row."""
    pairs = []
    for f in FEATURES:
        pairs += [F.lit(f.upper()), F.lit(f)]
    return F.element_at(F.create_map(*pairs), F.upper(_strip_ws(name)))


def feature_index(name: Column) -> Column:
    """Position 0..17 of a canonical feature name in :data:`FEATURES`, else NULL."""
    pairs = []
    for i, f in enumerate(FEATURES):
        pairs += [F.lit(f), F.lit(i)]
    return F.element_at(F.create_map(*pairs), name)


def parse_reading(cell: Column) -> Column:
    """Cell text to a reading.

    NULL, blank and ``NR`` read as 0. Otherwise the flag characters are removed,
    white space trimmed, and the rest read as a decimal number; text that still
    is not a number gives NULL. No truncation of long decimals.
    """
    trimmed = _strip_ws(cell)
    cleaned = _strip_ws(F.translate(cell, FLAG_CHARS, ""))
    return (
        F.when(cell.isNull() | cell.rlike(_BLANK) | (trimmed == "NR"), F.lit(0.0))
        .when(cleaned.rlike(_NUMBER), cleaned.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def cell_kind(cell: Column) -> Column:
    """Classify a raw cell: 'blank', 'nr', 'flagged' (parses after removing flags),
    'bad' (does not parse) or 'number'."""
    trimmed = _strip_ws(cell)
    cleaned = _strip_ws(F.translate(cell, FLAG_CHARS, ""))
    has_flag = cell.rlike("[#*x]")
    return (
        F.when(cell.isNull() | cell.rlike(_BLANK), F.lit("blank"))
        .when(trimmed == "NR", F.lit("nr"))
        .when(~cleaned.rlike(_NUMBER), F.lit("bad"))
        .when(has_flag, F.lit("flagged"))
        .otherwise(F.lit("number"))
    )


# Sensor repair rules keyed on the feature: CH4 stuck at 0 reads 1.9; PM10 pegged
# at 1000 reads 0; SO2 outside [0, 10] reads 0.
def repair_reading(feature: Column, value: Column) -> Column:
    """Apply the repair rule of ``feature`` to a parsed reading. NULL stays NULL."""
    return (
        F.when((feature == "CH4") & (value == 0), F.lit(1.9))
        .when((feature == "PM10") & (value == 1000), F.lit(0.0))
        .when((feature == "SO2") & ((value < 0) | (value > 10)), F.lit(0.0))
        .otherwise(value)
    )


def was_repaired(feature: Column, value: Column) -> Column:
    """True when :func:`repair_reading` changes the value."""
    return F.coalesce(
        ((feature == "CH4") & (value == 0))
        | ((feature == "PM10") & (value == 1000))
        | ((feature == "SO2") & ((value < 0) | (value > 10))),
        F.lit(False),
    )
