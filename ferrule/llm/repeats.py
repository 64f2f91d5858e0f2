"""Exact search for windows of symbols that occur more than once in a corpus.

A symbol is a word or a byte. The search has two levels:

1. Every window of `length` symbols holds shorter windows of `half` symbols. The
   one with the smallest hash stands for it, so equal windows have equal
   representatives, and a corpus has few of them. Representatives that occur once
   rule out all windows they stand for.
2. The windows whose representative is repeated are compared at full length.

Whole texts are compared in the first level too. All windows of a text with an exact copy
are repeated; for the comparison with other texts one copy sends them.

Texts are dealt into blocks of bounded size. A block sends each distinct hash once,
with a mark if it has it several times, to the bucket that owns this range of
hashes. Common passages therefore cost one number a block however many documents
hold them. The bucket answers with two bits a hash: whether the corpus repeats it, and
whether this block is the first that has it. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ferrule.llm import textarrays as ta

BLOCK_BYTES = 2 << 20
BUCKET_SYMBOLS = 8 << 20

_SENT = "block int, bucket int, hashes binary, many binary"
_ANSWER = "block int, bucket int, repeated binary, first binary"
_SENT_ARROW = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("hashes", pa.binary()), ("many", pa.binary())])
_ANSWER_ARROW = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("repeated", pa.binary()), ("first", pa.binary())])

#: Reads a text column: 64-bit symbols, and the index of each text's first symbol.
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _slid(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """Minimum or maximum over each `width` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = least(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return least(values[: len(values) - rest], values[rest:]) if rest else values


def _unique(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes, and whether each occurs more than once."""
    ordered = np.sort(hashes)
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    at = np.flatnonzero(first)
    return ordered[at], np.diff(np.append(at, len(ordered))) > 1


@dataclass(frozen=True)
class Search:
    """What the tasks of one search share."""

    read: Reader
    length: int
    half: int
    bits: int

    def sent(self, block: int, hashes: np.ndarray, many: np.ndarray) -> pa.Table:
        """Sorted distinct hashes, cut into the ranges that the buckets own."""
        columns: tuple[list, list, list, list] = ([], [], [], [])
        for bucket, a, b in self.ranges(hashes):
            for column, value in zip(columns, (block, bucket, hashes[a:b].tobytes(), np.packbits(many[a:b]).tobytes())):
                column.append(value)
        return pa.table(list(columns), schema=_SENT_ARROW)

    def ranges(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        owner = (hashes >> np.uint64(63 - self.bits)).astype(np.int64) >> 1
        cut = np.flatnonzero(np.diff(owner, prepend=-1, append=1 << 62))
        return [(int(owner[a]), int(a), int(b)) for a, b in zip(cut[:-1], cut[1:])]

    def answered(self, hashes: np.ndarray, answers: dict[int, bytes]) -> np.ndarray:
        """The bits that the buckets gave for sorted distinct hashes."""
        found = np.zeros(len(hashes), bool)
        for bucket, a, b in self.ranges(hashes):
            found[a:b] = np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=b - a)
        return found

    def first_level(self, texts: pa.Table) -> pa.Table:
        return self.sent(texts["block"][0].as_py(), *_Block(self, texts).short())

    def second_level(self, texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Full-length hashes of the surviving windows, and the first answer for the block itself."""
        if not texts.num_rows or not answers.num_rows:
            return _SENT_ARROW.empty_table()
        number, block = texts["block"][0].as_py(), _Block(self, texts)
        repeated, first = (self.answered(block.short()[0], _by_bucket(answers, x)) for x in ("repeated", "first"))
        own = pa.table([[number], [-1 - number], [np.packbits(repeated).tobytes()], [np.packbits(first).tobytes()]], schema=_SENT_ARROW)
        return pa.concat_tables([own, self.sent(number, *block.long(repeated, first)[2:])])

    def covered(self, texts: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol of the block whether a repeated window covers it; and the bounds."""
        block = _Block(self, texts)
        step = np.zeros(len(block.symbols) + 1, np.int32)
        repeated, first = (_by_bucket(answers, x) for x in ("repeated", "first"))
        if repeated:
            own, size = -1 - texts["block"][0].as_py(), len(block.short()[0])
            level = (np.unpackbits(np.frombuffer(x.pop(own), np.uint8), count=size).astype(bool) for x in (repeated, first))
            copied, starts, hashes, _ = block.long(*level)
            starts = starts[~copied[starts]]
            found = self.answered(hashes, repeated)[np.searchsorted(hashes, block.windows[starts])] if len(starts) else []
            step[starts[found]] = 1
            step[starts[found] + self.length] -= 1
            return (np.cumsum(step[:-1], dtype=np.int32) > 0) | copied, block.bounds
        return step[:-1] > 0, block.bounds


class _Block:
    """The texts of one block as symbols, with what both levels compare."""

    def __init__(self, search: Search, texts: pa.Table):
        self.search = search
        self.symbols, self.bounds = search.read(*ta.text_bytes(texts["text"]))
        self.whole = ta.whole_windows(self.bounds, search.length)
        self.least = np.zeros(0, np.uint64)  # each window's representative; 0: no whole window
        self.texts = ta.stretch_hashes(self.symbols, self.bounds)
        self.long_texts = np.diff(self.bounds) >= search.length
        self._short: tuple[np.ndarray, np.ndarray] | None = None

    def short(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct hashes of representatives and texts, and whether each occurs more than once."""
        if self._short is None:
            if not self.whole.any():
                self._short = np.zeros(0, np.uint64), np.zeros(0, bool)
            else:
                width = self.search.length - self.search.half
                pieces = ta.window_hashes(self.symbols, self.search.half) | np.uint64(1)
                self.least = np.where(self.whole, _slid(pieces, width + 1, np.minimum), np.uint64(0))
                edge = np.zeros(width, np.uint64)
                most = _slid(np.concatenate((edge, self.least, edge)), width + 1, np.maximum)
                self._short = _unique(np.concatenate((pieces[most == pieces], self.texts[self.long_texts])))
        return self._short

    def long(self, repeated: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Whether each symbol is in a text with an exact copy; starts of the windows to compare;
        their sorted distinct hashes, and whether each is known to occur more than once."""
        distinct, _ = self.short()
        if not len(distinct):
            return np.zeros(len(self.symbols), bool), np.zeros(0, np.int64), distinct, np.zeros(0, bool)
        place = np.minimum(np.searchsorted(distinct, self.texts), len(distinct) - 1)
        copied = (self.long_texts & repeated[place]).repeat(np.diff(self.bounds))
        sender = (self.long_texts & repeated[place] & first[place]).repeat(np.diff(self.bounds))

        change = np.flatnonzero(np.diff(self.least, prepend=~self.least[:1]))
        own = self.least[change]
        kept = (own > 0) & repeated[np.minimum(np.searchsorted(distinct, own), len(distinct) - 1)]
        survives = np.repeat(kept, np.diff(np.append(change, len(self.least))))
        n = len(survives)
        starts = np.flatnonzero(survives & (~copied[:n] | sender[:n]))
        self.windows = ta.window_hashes(self.symbols, self.search.length)
        return copied, starts, *_unique(np.concatenate((self.windows[starts], self.windows[starts[sender[starts]]])))


def _by_bucket(answers: pa.Table, column: str) -> dict[int, bytes]:
    return dict(zip(answers["bucket"].to_pylist(), answers[column].to_pylist()))


def _answer(sent: pa.Table) -> pa.Table:
    """For each hash that a bucket got: does the corpus repeat it, is this the first block with it."""
    if sent["bucket"][0].as_py() < 0:
        return pa.table([sent["block"], sent["bucket"], sent["hashes"], sent["many"]], schema=_ANSWER_ARROW)
    sent = sent.sort_by("block")
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in sent["hashes"]]
    sizes = [len(x) for x in parts]
    many = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n) for x, n in zip(sent["many"], sizes)]
    hashes, repeated = np.concatenate(parts), np.concatenate(many).astype(bool)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    of = np.cumsum(new) - 1
    begin = np.flatnonzero(new)
    group = np.logical_or.reduceat(repeated[order], begin) | (np.diff(np.append(begin, len(order))) > 1)
    repeated[order] = group[of]
    first = np.zeros(len(order), bool)
    first[order[begin]] = True
    packed = ([np.packbits(x).tobytes() for x in np.split(bits, np.cumsum(sizes)[:-1])] for bits in (repeated, first))
    return pa.table([sent["block"], sent["bucket"], *packed], schema=_ANSWER_ARROW)


def without_repeats(
    documents: DataFrame, id_column: str, text_column: str, read: Reader, length: int, half: int,
    finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str,
) -> DataFrame:
    """Find each repeated window of `length` symbols and let `finish` build the result rows.

    finish gets a block's rows (id, text), whether each symbol is covered by a
    repeated window, and the index of each text's first symbol.
    """
    texts = ta.text_rows(documents).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, size // BLOCK_BYTES)
    search = Search(read, length, half, max(0, (size // BUCKET_SYMBOLS).bit_length()))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def start(rows: pa.Table) -> pa.Table:
        return search.first_level(rows)

    def extend(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return search.second_level(rows, answers)

    first = dealt.groupBy("block").applyInArrow(start, _SENT).groupBy("bucket").applyInArrow(_answer, _ANSWER)
    second = (
        dealt.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(extend, _SENT)
        .groupBy("bucket").applyInArrow(_answer, _ANSWER)
    )

    def result(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return finish(rows, *search.covered(rows, answers))

    return dealt.groupBy("block").cogroup(second.groupBy("block")).applyInArrow(result, schema)
