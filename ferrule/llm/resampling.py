"""Draw the documents that look most like a target collection.

Importance resampling on hashed n-grams: a bucket of n-grams gains by how much more often the
target holds it than the corpus does. A document's weight is the mean gain of its n-grams.
With Gumbel noise on the weights, the highest scores are a sample without replacement.

Each slice of texts first interns its n-grams in an open-addressed table, so that a bucket is
computed once for each distinct n-gram and every occurrence then only looks up its slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ferrule.llm import textarrays as ta
from ferrule.operators.ordering import with_positions

#: The multipliers of xxhash64.
_PRIMES = (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """xxhash64 (seed 0) of each span of bytes. Spans below 32 bytes take each step of the hash together."""
    one, two, three, four, five = (np.uint64(x) for x in _PRIMES)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from each place on
    sizes = ends - starts
    out, at = sizes.astype(np.uint64) + five, starts.copy()
    for _ in range(3):
        i = np.flatnonzero(ends - at >= 8)
        out[i] = _turned(out[i] ^ _turned(eights[at[i]] * two, 31) * one, 27) * one + four
        at[i] += 8
    i = np.flatnonzero(ends - at >= 4)
    out[i] = _turned(out[i] ^ (eights[at[i]] & np.uint64(0xFFFFFFFF)) * one, 23) * two + three
    at[i] += 4
    for _ in range(3):
        i = np.flatnonzero(at < ends)
        out[i] = _turned(out[i] ^ data[at[i]] * five, 11) * one
        at[i] += 1
    out = (out ^ (out >> np.uint64(33))) * two
    out = (out ^ (out >> np.uint64(29))) * three
    out ^= out >> np.uint64(32)
    long = np.flatnonzero(sizes >= 32)
    out[long] = np.fromiter(map(xxhash.xxh64_intdigest, _pieces(data, starts[long], ends[long])), np.uint64, len(long))
    return out


def interned(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give equal spans of bytes the same slot: each span's slot, and for each slot one of its spans.

    A span tries the slot that its xxhash64 key names, then the following ones, until it
    finds a free one or its own bytes. All spans take each step together.
    """
    keys = span_keys(data, starts, ends)
    mask = (1 << max(4, int(2 * len(starts)).bit_length())) - 1
    table = np.full(mask + 1, -1)
    slot = (keys & np.uint64(mask)).astype(np.int64)
    sizes, left = ends - starts, np.arange(len(starts))
    while len(left):
        free = left[table[slot[left]] < 0]
        table[slot[free]] = free
        owner = table[slot[left]]
        alike = np.flatnonzero((keys[owner] == keys[left]) & (sizes[owner] == sizes[left]))
        other = np.ones(len(left), bool)
        other[alike] = ~ta.equal_spans(data, starts[left[alike]], starts[owner[alike]], sizes[left[alike]])
        left = left[other]
        slot[left] = (slot[left] + 1) & mask
    taken = np.flatnonzero(table >= 0)
    place = np.zeros(mask + 1, np.int64)
    place[taken] = np.arange(len(taken))
    return place[slot], table[taken]


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each distinct n-gram; the n-gram and the text of each occurrence; and each text's number of words.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    data, bounds = ta.text_bytes(texts)
    data = ta.lowered(data)
    starts, ends, index = ta.runs((data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)), bounds)
    data, starts, ends = ta.packed_words(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(index))
    whole = [np.flatnonzero(text[n:] == text[: len(text) - n]) for n in range(min(longest, len(text)))]
    begin = np.concatenate([starts[i] for i in whole] or [starts])
    end = np.concatenate([ends[i + n] for n, i in enumerate(whole)] or [ends])
    slot, first = interned(data, begin, end)
    bucket = np.fromiter(map(crc32, _pieces(data, begin[first], end[first])), np.int64, len(first)) % buckets
    return bucket, slot, np.concatenate([text[i] for i in whole] or [text]), np.diff(index)


def _counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in ta.slices(batches, "text"):
            bucket, slot, _, _ = _features(batch.column("text"), longest, buckets)
            np.add.at(total, bucket, np.bincount(slot, minlength=len(bucket)))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"]] = found["n"]
    return total


def _noise(id_column: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    percent: int = 25, min_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7,
) -> DataFrame:
    """Score documents by their likeness to the target's texts and draw percent of them.

    Returns one row for each input row: doc_id, n_features (n-grams of 1 to `longest` words,
    repeats counted), weight (the floored mean gain in thousandths; 0 without words), score
    (weight plus noise) and rank (from 1 for the highest score; null if not drawn). Ties go to
    the smaller id. Documents of fewer than min_words words are scored but never drawn.

    A null text has no words. A row without an id has no score and is never drawn. Rows with
    equal ids get the same noise and are drawn one by one. target has a column text; where it
    or the corpus is empty, all gains follow from the other's counts. Other columns are ignored.
    The Spark driver holds one count for each bucket.
    """
    texts = ta.text_rows(documents).select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    corpus, wanted = _counts(texts.select("text"), longest, buckets), _counts(target.select("text"), longest, buckets)
    gains = np.floor(1000 * np.log((wanted + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (wanted.sum() + buckets)))).astype(np.int64)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            bucket, slot, text, words = _features(batch.column("text"), longest, buckets)
            total, size = np.zeros(len(words), np.int64), np.bincount(text, minlength=len(words))
            np.add.at(total, text, gains[bucket][slot])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(size), pa.array(total // np.maximum(size, 1))], ["doc_id", "n_words", "n_features", "weight"])

    scored = texts.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
    scored = scored.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).checkpoint()
    able = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    ranked = with_positions(scored.where(able), [F.desc("score"), "doc_id", "n_features"], "rank", 1)
    drawn = scored.where(able).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")


def documents_like_the_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and its rank if it is among the quarter drawn."""
    documents, target = (spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return resample(documents, target)
