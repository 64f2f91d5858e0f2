"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not which sentences. Each sentence gets a
probability from its words, and a document is toxic if at least one sentence is:
its score is the noisy-or of its sentences. Training fits the word weights through
that combination, so the same weights then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ferrule.llm import textarrays as ta

FEATURES = 1 << 18
#: Labelled documents taken for fitting, at most: clean and toxic ones.
SAMPLE = (4000, 2500)
THRESHOLD = 0.3


def _sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words; index of each sentence's first word (len + 1); each
    text's first sentence (len + 1); and the byte span of each sentence in its text.

    Words are runs of letters, digits and non-ASCII bytes with A-Z in lower case. A
    sentence ends after . ! ? or a line break.
    """
    data, bounds = ta.text_bytes(texts)
    data = ta.lowered(data)
    starts, ends, index = ta.runs((data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)), bounds)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return empty, np.zeros(1, np.int64), np.zeros(len(bounds), np.int64), empty, empty
    stops = np.concatenate(([0], np.cumsum((data == 46) | (data == 33) | (data == 63) | (data == 10))))
    new = np.append(True, stops[starts[1:]] > stops[ends[:-1]])
    new[index[:-1][index[:-1] < len(starts)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    sentence_of = np.searchsorted(first, index)
    begin = bounds[:-1].repeat(np.diff(sentence_of))
    features = (ta.span_hashes(data, starts, ends) % np.uint64(FEATURES)).astype(np.int64)
    return features, np.append(first, len(starts)), sentence_of, starts[first] - begin, ends[last] - begin


def _sums(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Sum of each stretch of values; index has one more entry than there are stretches."""
    return np.diff(np.concatenate(([0.0], np.cumsum(values)))[index])


def _sentence_scores(weights: np.ndarray, bias: float, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.add.reduceat(weights[features], first[:-1]) if len(features) else np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(total.astype(float) + bias, -30, 30)))


def _noisy_or(scores: np.ndarray, sentence_of: np.ndarray) -> np.ndarray:
    return -np.expm1(_sums(np.log1p(-np.minimum(scores, 1 - 1e-12)), sentence_of))


def fit(features: np.ndarray, first: np.ndarray, sentence_of: np.ndarray, toxic: np.ndarray, rounds: int = 150, penalty: float = 1e-4, stands_for: tuple[float, float] = (1.0, 1.0)) -> tuple[np.ndarray, float]:
    """Word weights and bias that maximise the likelihood of the documents' labels.

    The words are given as _sentences returns them. stands_for says how many labelled documents
    each clean and each toxic one stands for, so that a sample keeps their true shares. Gradient steps with momentum scaling
    (Adam) on all documents; the absolute penalty sets the weight of words without clear
    evidence to zero. Without texts of both kinds the weights are zero and every sentence
    gets the same small score.
    """
    weights, bias = np.zeros(FEATURES), -6.0
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return weights, bias
    used = np.unique(features)
    own = np.searchsorted(used, features).astype(np.int32)
    weight = np.zeros(len(used) + 1)
    weight[-1] = bias
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    length = np.diff(first)
    counts = np.where(toxic, stands_for[1], stands_for[0])
    for step in range(1, rounds + 1):
        score = _sentence_scores(weight[:-1], weight[-1], own, first)
        document = np.clip(_noisy_or(score, sentence_of), 1e-9, 1 - 1e-9)
        slope = counts * np.where(toxic, -(1 - document) / document, 1.0)  # of the loss, by each sentence's -log(1 - score)
        by_sentence = slope.repeat(np.diff(sentence_of)) * score
        gradient = np.append(np.bincount(own, by_sentence.repeat(length), len(used)), by_sentence.sum()) / counts.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = 0.15 / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        weight -= rate * mean / (1 - 0.9**step)
        weight[:-1] = np.sign(weight[:-1]) * np.maximum(np.abs(weight[:-1]) - rate[:-1] * penalty, 0)
    weights[used] = weight[:-1]
    return weights, float(weight[-1])


def held_out(id_column: Column) -> Column:
    """The quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> tuple[np.ndarray, float]:
    """Fit on at most sample[0] clean and sample[1] toxic labelled documents.

    Rows that held_out names, and null texts, ids and labels, take no part. The sample
    is the same in every run: ids are ordered by their hash. It bounds what the
    Spark driver holds, whatever the corpus' size. Where it leaves out documents of a
    kind, the others of that kind count for them.
    """
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).distinct()
    part = lambda kind: usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample[kind])
    chosen = part(0).unionByName(part(1))
    labelled = dict(usable.groupBy("toxic").count().collect())
    stands_for = tuple(max(1.0, labelled.get(kind, 0) / max(1, sample[kind])) for kind in (0, 1))
    rows = ta.text_rows(documents).select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            features, first, sentence_of, _, _ = _sentences(batch.column("text"))
            words = pa.ListArray.from_arrays(pa.array(first[sentence_of], pa.int32()), pa.array(features, pa.int32()))
            lengths = pa.ListArray.from_arrays(pa.array(sentence_of, pa.int32()), pa.array(np.diff(first), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), words, lengths], ["doc_id", "toxic", "words", "lengths"])

    read_rows = rows.mapInArrow(read, "doc_id long, toxic int, words array<int>, lengths array<int>").orderBy("doc_id", "toxic", "words").toArrow()
    words, lengths = (read_rows[x].combine_chunks() for x in ("words", "lengths"))
    index = lambda sizes: np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    sentences = pa.compute.list_value_length(lengths).to_numpy()
    return fit(words.flatten().to_numpy(), index(lengths.flatten().to_numpy()), index(sentences), read_rows["toxic"].to_numpy(), stands_for=stands_for)


def score(documents: DataFrame, model: tuple[np.ndarray, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score documents and locate the sentences that make them toxic.

    Returns doc_id, score (0 to 1) and offending: begin and end (bytes in the text) and
    score of each sentence with a score of THRESHOLD or more. One row for each input
    row; a null, empty or wordless text scores 0 and has no sentences. Other columns are
    ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))
    spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            features, first, sentence_of, begin, end = _sentences(batch.column("text"))
            each = _sentence_scores(*shared.value, features, first)
            bad = np.flatnonzero(each >= THRESHOLD)
            found = pa.StructArray.from_arrays([begin[bad], end[bad], each[bad]], ["begin", "end", "score"])
            offending = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, sentence_of), pa.int32()), found)
            total = np.clip(_noisy_or(each, sentence_of), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total), offending.cast(spans)], ["doc_id", "score", "offending"])

    rows = ta.text_rows(documents).select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double, offending array<struct<begin: long, end: long, score: double>>")


def keep_clean(documents: DataFrame, model: tuple[np.ndarray, float], text_column: str = "text") -> DataFrame:
    """The rows whose text scores below THRESHOLD, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_column):
            features, first, sentence_of, _, _ = _sentences(batch.column(text_column))
            yield batch.filter(pa.array(_noisy_or(_sentence_scores(*shared.value, features, first), sentence_of) < THRESHOLD))

    return ta.text_rows(documents).mapInArrow(kept, documents.schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of three quarters of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score(documents, train(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")
