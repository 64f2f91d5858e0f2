"""Substring deduplication by words: remove every passage that stands elsewhere too.

Each passage is first stood for by one of half its length, the one with the least
hash. Only passages whose stand-in repeats are compared at full length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrule.llm import textarrays as ta
from ferrule.llm.repeats import without_repeats

_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


def _read(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, index = ta.words(data, bounds)
    return ta.span_hashes(data, starts, ends), index


def _kept(rows: pa.Table, covered: np.ndarray, index: np.ndarray) -> pa.Table:
    """The words outside covered passages, joined by one space."""
    data, bounds = ta.text_bytes(rows["text"])
    starts, ends, _ = ta.words(data, bounds)
    stay = np.flatnonzero(~covered)
    step = np.zeros(len(data) + 1, np.int32)
    step[starts[stay]] = 1
    step[ends[stay]] -= 1
    inside = np.cumsum(step[:-1]) > 0
    text_of = np.searchsorted(index, stay, side="right")
    between = ends[stay[:-1]][text_of[:-1] == text_of[1:]]  # the place after each word but a text's last
    inside[between] = True
    spaced = data.copy()
    spaced[between] = 32
    out = [spaced[a:b][inside[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    removed = np.concatenate(([0], np.cumsum(covered)))[index]
    return pa.table([rows["id"], np.diff(index), np.diff(removed), pa.array(out, pa.binary())], schema=_RESULT)


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 35) -> DataFrame:
    """Remove each word covered by a passage of `words` words that also starts elsewhere.

    Words are runs of characters other than ASCII white space, taken unchanged.
    Passages stay within one document and are judged on the input, so all copies of
    a passage go, overlapping ones and those within one document included.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one
    space, as UTF-8 bytes), one row for each input row. A null or empty text has no
    words and keeps an empty text. Rows with equal ids are separate documents.
    Other columns of the input are ignored. An empty table gives an empty result.
    """
    return without_repeats(documents, id_column, text_column, _read, words, (words + 1) // 2, _kept, "doc_id long, n_words long, n_removed long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without its repeated 35-word passages, and its digest."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
