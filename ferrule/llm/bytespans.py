"""Suffix deduplication by bytes: remove every long byte string that stands elsewhere too.

A full suffix sort would carry a tuple for each byte of text through every level of
its recursion. Here only sampled suffixes are compared first: the place with the
least hash in each window, which equal windows choose alike. What they show to be
repeated is then induced for the suffixes between them at full length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrule.llm import textarrays as ta
from ferrule.llm.repeats import without_repeats

_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
    ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary()),
])


def _read(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ta.byte_symbols(data), bounds


def _kept(rows: pa.Table, covered: np.ndarray, bounds: np.ndarray) -> pa.Table:
    data, _ = ta.text_bytes(rows["text"])
    removed = np.concatenate(([0], np.cumsum(covered)))[bounds]
    begins, ends, index = ta.runs(covered, bounds)
    texts = np.repeat(bounds[:-1], np.diff(index))
    spans = pa.StructArray.from_arrays([pa.array(begins - texts), pa.array(ends - texts)], ["begin", "end"])
    kept = [data[a:b][~covered[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table([
        rows["id"], np.diff(bounds), np.diff(removed), pa.ListArray.from_arrays(pa.array(index, pa.int32()), spans), pa.array(kept, pa.binary()),
    ], schema=_RESULT)


def remove_repeated_bytes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts elsewhere.

    Strings stay within one document and are judged on the input, so all copies go,
    overlapping ones and those within one document included.

    Returns doc_id, n_bytes, n_removed, spans (begin and end of each maximal removed
    run, in bytes) and kept (the bytes left; a cut may fall inside a character), one
    row for each input row. A null text counts as empty. Rows with equal ids are
    separate documents. Other columns of the input are ignored. An empty table gives
    an empty result.
    """
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>, kept binary"
    return without_repeats(documents, id_column, text_column, _read, length, (length + 1) // 2, _kept, schema)


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without its repeated 200-byte strings, and its digest."""
    found = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
