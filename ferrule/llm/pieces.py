"""SentencePiece encoding and decoding with a batched Viterbi search.

A text is cut into words that no piece crosses. The distinct words of a batch are
grouped by length, and all words of one length advance together, one character at a
time: the hashes of the substrings that end there are looked up in the sorted hashes
of the pieces, and the best way to reach the place is kept as a backpointer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ferrule.llm import textarrays as ta

SPACE = "▁"
#: Stands for a written U+2581, which no piece may match: it goes through bytes and so stays apart from a space.
_WRITTEN = "\U0010ffff"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_KNOWN_WORDS = 300_000
#: Characters of one group of equal-length words, at most.
_GROUP = 1 << 16


@dataclass(frozen=True)
class Pieces:
    """Vocabulary arrays. hashes are sorted; ids and scores follow their order."""

    hashes: np.ndarray
    starts: np.ndarray  # whether a piece's hash has these first 20 bits
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    unknown_id: int
    worst: float
    written: list[bytes]
    lengths: list[int]


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each row's every window of `length` characters."""
    out = np.zeros((codes.shape[0], codes.shape[1] - length + 1), np.uint64)
    for i in range(length):
        out = ta.mix(out + codes[:, i : i + out.shape[1]] + np.uint64(1))
    return out


def load(model: bytes) -> Pieces:
    """Read a SentencePiece model with byte fallback.

    Unigram models keep their log-probabilities. A BPE model stores merge ranks
    instead; by Zipf's law a piece of rank r gets the log-probability of 1 / (r + 1),
    normalised over the vocabulary.
    """
    read = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = read.get_piece_size()
    names = [read.id_to_piece(i) for i in range(n)]
    special = np.array([read.is_control(i) or read.is_unknown(i) or read.is_unused(i) or read.is_byte(i) for i in range(n)])
    scores = np.array([read.get_score(i) for i in range(n)])
    if np.all(scores == np.round(scores)):
        rank = np.clip(-scores, 0, n)
        scores = -np.log(rank + 1) - np.log(np.log(n + 1) + 0.58)
    own = np.flatnonzero(~special)
    hashes = np.array([_hashes(np.array([list(map(ord, names[i]))], np.uint64), len(names[i]))[0, 0] for i in own], np.uint64)
    order = np.argsort(hashes)
    written = [b"" if read.is_control(i) else bytes([int(names[i][1:-1], 16)]) if read.is_byte(i) else names[i].replace(SPACE, " ").encode() for i in range(n)]
    byte_ids = np.array([read.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    starts = np.zeros(1 << 20, bool)
    starts[hashes >> np.uint64(44)] = True
    return Pieces(hashes[order], starts, own[order].astype(np.int32), scores[own][order], max(len(names[i]) for i in own), byte_ids, read.unk_id(), float(scores[own].min()) - 10, written, list(map(len, names)))


def _best(pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length (rows of characters): the length of the last piece of the
    best way to each place, and that piece's id (-1: a character without a piece)."""
    rows, n = codes.shape
    longest = min(pieces.longest, n)
    score = np.full((longest, rows, n), -np.inf, np.float32)
    ids = np.full((longest, rows, n), -1, np.int32)
    window = np.zeros((rows, n), np.uint64)
    for length in range(1, longest + 1):
        window = ta.mix(window[:, : n - length + 1] + codes[:, length - 1 :] + np.uint64(1))
        row, place = np.nonzero(pieces.starts[window >> np.uint64(44)])
        wanted = window[row, place]
        at = np.minimum(np.searchsorted(pieces.hashes, wanted), len(pieces.hashes) - 1)
        hit = pieces.hashes[at] == wanted
        score[length - 1, row[hit], place[hit] + length - 1] = pieces.scores[at[hit]]
        ids[length - 1, row[hit], place[hit] + length - 1] = pieces.ids[at[hit]]
    score[0][ids[0] < 0] = pieces.worst
    total = np.full((rows, n + longest), -np.inf)
    total[:, longest - 1] = 0.0
    back = np.zeros((rows, n), np.int32)
    every = np.arange(rows)
    for end in range(n):
        ways = total[:, end : end + longest][:, ::-1] + score[:, :, end].T
        back[:, end] = ways.argmax(axis=1)
        total[:, end + longest] = ways[every, back[:, end]]
    return back + 1, ids[back, every[:, None], np.arange(n)[None, :]]


def _with_bytes(pieces: Pieces, word: str, ids: np.ndarray) -> np.ndarray:
    """Put the byte pieces of the character in each place that has no piece (-1)."""
    out, at = [], 0
    for i in ids.tolist():
        if i < 0:
            out.extend(pieces.byte_ids[list(word[at].replace(_WRITTEN, SPACE).encode())].tolist())
        else:
            out.append(i)
        at += 1 if i < 0 else pieces.lengths[i]
    return np.array(out, np.int32)


def encode_words(pieces: Pieces, words: list[str]) -> list[np.ndarray]:
    """Piece ids of each word; characters without a piece become their UTF-8 bytes."""
    out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        alike = np.flatnonzero(lengths == n)
        for part in np.array_split(alike, max(1, -(-len(alike) * n // _GROUP))):
            codes = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), np.uint32).reshape(len(part), n).astype(np.uint64)
            lasts, ids = _best(pieces, codes)
            end, every, found = np.full(len(part), n), np.arange(len(part)), []
            while end.any():  # from the words' ends back to their begins
                found.append(np.where(end > 0, ids[every, end - 1], -2))
                end = np.where(end > 0, end - lasts[every, end - 1], 0)
            found = np.stack(found[::-1], axis=1)
            for row, i in enumerate(part):
                out[i] = found[row]
            short, bare = (found == -2).any(axis=1), (found == -1).any(axis=1)
            for row in np.flatnonzero(short | bare):
                own = found[row][found[row] > -2]
                out[part[row]] = _with_bytes(pieces, words[part[row]], own) if bare[row] else own
    return out


def _with(table: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in table.schema if f.name != name), T.StructField(name, kind)])


def encode(documents: DataFrame, model: bytes, text_column: str = "text", output: str = "tokens") -> DataFrame:
    """Add the piece ids of a text as array<int>; all other columns stay.

    A space is put before the text, as the model expects, and every character counts,
    runs of spaces included. A null text gives null and an empty text no ids. A column
    named like the output is replaced. Control pieces are never read from a text.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(load(model))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}  # a small array takes three times the memory of its bytes
        for batch in ta.slices(batches, text_column):
            texts = batch.column(text_column).to_pylist()
            cut = [_WORD.findall(SPACE + t.replace(SPACE, _WRITTEN).replace(" ", SPACE)) if t else [] for t in texts]
            if len(known) > _KNOWN_WORDS:
                known.clear()
            new = list({w for words in cut for w in words if w not in known})
            known.update(zip(new, (x.tobytes() for x in encode_words(pieces.value, new))))
            ids = [known[w] for words in cut for w in words]
            ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)))[np.cumsum([0, *map(len, cut)])]
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)), mask=None)
            if batch.column(text_column).null_count:
                tokens = pa.array([None if t is None else x for t, x in zip(texts, tokens.to_pylist())], pa.list_(pa.int32()))
            kept = [n for n in batch.schema.names if n != output]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), tokens], [*kept, output])

    return ta.text_rows(documents).mapInArrow(encoded, _with(documents, output, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, model: bytes, tokens_column: str = "tokens", output: str = "decoded") -> DataFrame:
    """Add the text that piece ids stand for, without the space that encoding put before it.

    Null ids give null. Bytes that are no whole character become U+FFFD.
    """
    written = encoded.sparkSession.sparkContext.broadcast(load(model).written)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = []
                for ids in part.column(tokens_column):
                    text = None if not ids.is_valid else b"".join(map(written.value.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist())).decode("utf-8", "replace")
                    texts.append(text[1:] if text and text[0] == " " else text)
                kept = [n for n in part.schema.names if n != output]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), pa.array(texts, pa.string())], [*kept, output])

    return encoded.mapInArrow(decoded, _with(encoded, output, T.StringType()))


def model_file(folder: str, name: str = "piece_bpe_32k.model") -> bytes:
    """The bytes of a model file that the Spark driver can read."""
    with open(f"{folder}/{name}", "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding gives back its exact text.

    The model is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    model = model_file(os.environ["TOKENIZER_DIR"])
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    back = decode(encode(documents, model), model)
    return back.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", F.expr("decoded <=> text").alias("exact"))
