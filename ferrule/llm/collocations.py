"""Mine phrases whose words stand together far more often than their frequencies suggest.

Every phrase is hashed by Rabin-Karp fingerprints: polynomial sums over the bytes of a block of
texts give the hash of any stretch by one subtraction. A block sends each distinct fingerprint
once, with its count, to the bucket that owns this range of hashes. Only phrases whose
fingerprint turns out frequent are looked up again in the texts, where occurrences with equal
fingerprints are compared byte by byte, and written out as text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ferrule.llm import textarrays as ta

#: Bytes of text in one block and, on average, behind the fingerprints of one bucket.
BLOCK_BYTES, BUCKET_BYTES = 3 << 20, 8 << 20
#: Bytes of a fingerprint. Two phrases with the same one are told apart by their text.
PRINT_BYTES = 6

_SENT = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("prints", pa.binary()), ("counts", pa.binary())])
_ANSWER = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("frequent", pa.binary())])
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


class _Block:
    """All phrases of 1 to `longest` words in the texts of a block, with their fingerprints."""

    def __init__(self, texts: pa.Table, longest: int):
        data, bounds = ta.text_bytes(texts["text"])
        data = ta.lowered(data)
        stop = np.isin(data, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
        starts, ends, index = ta.runs(~(stop | (data == 32) | (data == 9)), bounds)
        text, stops = np.repeat(np.arange(texts.num_rows), np.diff(index)), np.cumsum(stop)
        piece = np.cumsum(np.append(True, (text[1:] != text[:-1]) | (stops[starts[1:]] > stops[ends[:-1] - 1]))[: len(text)])
        self.data, starts, ends = ta.packed_words(data, starts, ends)
        whole = [np.flatnonzero(piece[n:] == piece[: len(piece) - n]) for n in range(min(longest, len(piece)))]
        first = np.concatenate([np.zeros(0, np.int64), *whole])
        self.words = np.repeat(np.arange(1, len(whole) + 1), [len(x) for x in whole])
        self.text, self.starts, self.ends = text[first], starts[first], ends[first + self.words - 1]
        self.sizes, self.text_words = self.ends - self.starts, np.diff(index)
        whole_prints = ta.mix(ta.span_hashes(self.data, self.starts, self.ends) + texts["salt"].to_numpy().view(np.uint64)[self.text])
        self.prints = whole_prints >> np.uint64(64 - 8 * PRINT_BYTES) << np.uint64(64 - 8 * PRINT_BYTES)

    def phrases(self, texts: pa.Table, at: np.ndarray) -> pa.Table:
        """Distinct phrases among the occurrences `at`, with their counts here. Occurrences whose
        fingerprint is that of another phrase are counted apart."""
        out = []
        while len(at):
            _, first, of = np.unique(self.prints[at], return_index=True, return_inverse=True)
            own = at[first][of]
            same = (self.sizes[own] == self.sizes[at]) & (texts["salt"].to_numpy()[self.text[own]] == texts["salt"].to_numpy()[self.text[at]])
            same[same] = ta.equal_spans(self.data, self.starts[at[same]], self.starts[own[same]], self.sizes[at[same]])
            found = at[first]
            out.append(pa.table([
                texts["lang"].take(pa.array(self.text[found])), ta.span_strings(self.data, self.starts[found], self.sizes[found]),
                pa.array(self.words[found], pa.int32()), np.bincount(of[same]),
            ], schema=_PHRASES))
            at = at[~same]
        return pa.concat_tables(out) if out else _PHRASES.empty_table()


def _packed(prints: np.ndarray) -> bytes:
    return prints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - PRINT_BYTES :].tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    own = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, PRINT_BYTES)
    out = np.zeros((len(own), 8), np.uint8)
    out[:, 8 - PRINT_BYTES :] = own
    return out.view("<u8").ravel()


def _answered(sent: pa.Table, least: int) -> pa.Table:
    """For each fingerprint that a bucket got, whether the corpus has it `least` times or more."""
    parts = [_unpacked(x) for x in sent["prints"]]
    prints, counts = np.concatenate(parts), np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in sent["counts"]])
    order = np.argsort(prints)
    begin = np.flatnonzero(np.append(True, np.diff(prints[order]) != 0))
    total = np.add.reduceat(counts[order], begin, dtype=np.int64)
    frequent = np.zeros(len(prints), bool)
    frequent[order] = np.repeat(total >= least, np.diff(np.append(begin, len(order))))
    cut = np.cumsum([len(x) for x in parts])[:-1]
    return pa.table([sent["block"], sent["bucket"], [np.packbits(x).tobytes() for x in np.split(frequent, cut)]], schema=_ANSWER)


def frequent_phrases(documents: DataFrame, id_column: str, text_column: str, lang_column: str, longest: int, least: int) -> DataFrame:
    """lang, phrase, words and n (occurrences) of all phrases of up to `longest` words that a language
    has `least` times or more; and for each language an empty phrase whose n counts all its words."""
    lang = F.coalesce(lang_column, F.lit("und"))
    texts = ta.text_rows(documents).select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("place"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = texts.select("lang", "salt", "text", F.pmod("place", F.lit(1 + size // BLOCK_BYTES)).cast("int").alias("block"))
    bits = np.uint64((size // BUCKET_BYTES).bit_length())

    def ranges(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that own the sorted fingerprints, and where each one's begin."""
        return np.unique((prints >> np.uint64(1)) >> (np.uint64(63) - bits), return_index=True)

    def sent(rows: pa.Table) -> pa.Table:
        prints, counts = np.unique(_Block(rows, longest).prints, return_counts=True)
        if not len(prints):
            return _SENT.empty_table()
        owner, begin = ranges(prints)
        counts = [x.tobytes() for x in np.split(counts.astype(np.uint32), begin[1:])]
        return pa.table([np.full(len(owner), rows["block"][0].as_py()), owner.astype(np.int32), [_packed(x) for x in np.split(prints, begin[1:])], counts], schema=_SENT)

    def written(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(rows, longest)
        prints, of = np.unique(block.prints, return_inverse=True)
        frequent, bits_of = np.zeros(len(prints), bool), dict(zip(answers["bucket"].to_pylist(), answers["frequent"]))
        owner, begin = ranges(prints)
        for bucket, a, b in zip(owner.tolist(), begin, np.append(begin[1:], len(prints))):
            frequent[a:b] = np.unpackbits(np.frombuffer(bits_of[bucket].as_buffer(), np.uint8), count=b - a)
        totals = pa.table([rows["lang"], pa.array([""] * rows.num_rows), np.zeros(rows.num_rows, np.int32), block.text_words], schema=_PHRASES)
        return pa.concat_tables([totals, block.phrases(rows, np.flatnonzero(frequent[of]))])

    answers = dealt.groupBy("block").applyInArrow(sent, "block int, bucket int, prints binary, counts binary")
    answers = answers.groupBy("bucket").applyInArrow(lambda rows: _answered(rows, least), "block int, bucket int, frequent binary")
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(written, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
    longest: int = 3, least: int = 10, covered_percent: int = 50, most: int = 2000,
) -> DataFrame:
    """The `most` strongest phrases of 2 to `longest` words of each language.

    Texts count with A-Z in lower case. Phrases stay between punctuation marks (.,;:!?) and line
    breaks; their words are parted by spaces and tabs. A phrase that occurs a times, at least
    `least`, is cut in two parts that occur l and r times; its score is the least
    floor(1000000 * a * a / (l * r)) of all cuts (the first of equal ones). A phrase is left out if
    a longer one that holds it has covered_percent of its occurrences or more.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score. Equal
    scores are ranked by a, then by phrase. A null language is `und`, a null text is empty.
    Repeated rows count each time. Other columns are ignored. Counts are exact.
    """
    counted = frequent_phrases(documents, id_column, text_column, lang_column, longest, least).checkpoint()
    longer = counted.where("words > 2").select("lang", "n", "words", F.split("phrase", " ").alias("parts"), F.expr("explode(sequence(2, words - 1)) AS size"))
    longer = longer.select("lang", "n", "parts", "size", F.expr("explode(sequence(1, words - size + 1)) AS at"))
    covered = longer.groupBy("lang", F.expr("array_join(slice(parts, at, size), ' ') AS phrase")).agg(F.max("n").alias("longest"))
    kept = counted.where("words > 1").join(covered, ["lang", "phrase"], "left").where((100 * F.col("longest") < covered_percent * F.col("n")) | F.col("longest").isNull())

    cut = kept.select("lang", "phrase", F.col("n").alias("a"), F.expr("explode(sequence(1, words - 1)) AS k"))
    cut = cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = [F.col(x).cast("decimal(19,0)").alias(x) for x in ("a", "l", "r")]
    score = cut.select("lang", "phrase", "k", *exact).withColumn("score", F.expr("(1000000BD * a * a) div (l * r)"))
    best = score.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = counted.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", *(F.col(x).cast("long").alias(y) if y != "phrase" else F.col(x) for x, y in (
        ("rank", "rank"), ("phrase", "phrase"), ("a", "a"), ("best.l", "l"), ("best.r", "r"), ("n", "n"), ("best.score", "score"))))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language's documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
