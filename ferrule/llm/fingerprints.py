"""Document fingerprints that tell how much, and which, paragraphs two versions share.

A fingerprint is an invertible Bloom lookup sketch: every paragraph's digest is added to three
cells. Subtracting two sketches cancels the paragraphs that both texts have. A cell that is left
with one digest gives it away; taking it out of its other cells frees the next ones (peeling).
If the difference is too large for the cells, both texts are sketched again with more.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ferrule.llm import textarrays as ta

#: Cells of a stored fingerprint; each has a count, a sum of digests and a sum of their checks.
CELLS = 24
#: Cells are added by this factor where a difference can't be peeled.
GROWTH = 4
#: About one word in CUT, picked by its hash, ends a paragraph within its line.
CUT = 4
#: Bytes of text in one range of ids, which one task puts in order.
RANGE_BYTES = 32 << 20


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct digests of each text's paragraphs, and where each text's begin (len + 1).

    Paragraphs end with their line or at words picked by their hash, so that an edit within a
    long line leaves the rest of it alone. White space between words doesn't count."""
    data, bounds = ta.text_bytes(texts)
    starts, ends, index = ta.words(data, bounds)
    words = ta.span_hashes(data, starts, ends)
    feeds = np.concatenate(([0], np.cumsum(data == 10)))
    first = np.ones(len(words), bool)
    first[1:] = (words[:-1] % np.uint64(CUT) == 0) | (feeds[starts[1:]] > feeds[ends[:-1]])
    first[index[:-1][index[:-1] < len(words)]] = True
    begin = np.flatnonzero(first)
    digests = ta.stretch_hashes(words, np.append(begin, len(words)))
    text = np.searchsorted(index, begin, side="right") - 1
    order = np.lexsort((digests, text))
    text, digests = text[order], digests[order]
    new = np.append(True, (np.diff(text) != 0) | (digests[1:] != digests[:-1]))[: len(text)]
    return digests[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _places(digests: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, one in each third."""
    third = np.uint64(cells // 3)
    return np.stack([(ta.mix(digests + np.uint64(i)) % third + np.uint64(i) * third).astype(np.int64) for i in (1, 2, 3)]) - int(third)


def sketches(digests: np.ndarray, owner: np.ndarray, owners: int, cells: int) -> np.ndarray:
    """Count, sum of digests and sum of their checks of all cells (3 x owners x cells)."""
    out = np.zeros((3, owners * cells), np.uint64)
    at = (_places(digests, cells) + owner * cells).ravel()
    for own, values in zip(out, (np.ones_like(digests), digests, ta.mix(~digests))):
        np.add.at(own, at, np.tile(values, 3))
    return out.reshape(3, owners, cells)


def peeled(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what subtracted sketches hold: the pair, the digest and the side (1 left, -1 right) of
    each paragraph found; and for each pair whether nothing is left."""
    _, pairs, cells = difference.shape
    count, total, check = difference.reshape(3, -1).copy()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    look = np.arange(len(count))
    while len(look):
        look = look[(count[look] + np.uint64(1) <= 2) & (count[look] != 0)]  # 1 or -1
        side = count[look].view(np.int64)
        digest = total[look] * count[look]
        pure = check[look] == ta.mix(~digest) * count[look]
        pair, digest, side = look[pure] // cells, digest[pure], side[pure]
        order = np.lexsort((digest, pair))
        order = order[np.append(True, (np.diff(pair[order]) != 0) | (np.diff(digest[order]) != 0))[: len(order)]]
        pair, digest, side = pair[order], digest[order], side[order]
        found.append((pair, digest, side))
        at = (_places(digest, cells) + pair * cells).ravel()
        for own, values in zip((count, total, check), (np.ones_like(digest), digest, ta.mix(~digest))):
            np.subtract.at(own, at, np.tile(values * side.view(np.uint64), 3))
        look = np.unique(at)
    empty = ~(count.reshape(pairs, cells).any(axis=1) | total.reshape(pairs, cells).any(axis=1))
    return *(np.concatenate(x) for x in zip(*found)), empty


def differing(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paragraphs that only one text of each pair has: pair, digest and side (1 left, -1 right).

    Both sides are given as paragraph_digests returns them."""
    waiting, cells, out = np.arange(len(left[1]) - 1), CELLS, []
    while len(waiting):
        later = []
        for part in np.array_split(waiting, 1 + len(waiting) * cells // (1 << 20)):
            sides = []
            for digests, index in (left, right):
                sizes = index[part + 1] - index[part]
                sides.append(sketches(digests[ta.spread(index[part], sizes)], np.repeat(np.arange(len(part)), sizes), len(part), cells))
            pair, digest, side, done = peeled(sides[0] - sides[1])
            whole = done[pair]
            out.append((part[pair[whole]], digest[whole], side[whole]))
            later.append(part[~done])
        waiting, cells = np.concatenate(later), cells * GROWTH
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def fingerprints(digests: np.ndarray, index: np.ndarray) -> list[str]:
    """Each text's sketch of CELLS cells as Base64."""
    owner = np.repeat(np.arange(len(index) - 1), np.diff(index))
    rows = sketches(digests, owner, len(index) - 1, CELLS).transpose(1, 0, 2)
    return [base64.b64encode(row.tobytes()).decode() for row in rows]


def compare_versions(versions: DataFrame, base: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint the text column `base` and compare it with other text columns of the same rows.

    others maps text columns to a name for the results. Returns the input without its text
    columns and with fingerprint, and for each other column <name>_fingerprint, near_<name> (shared
    paragraphs among all that either text has; 1 if both have none), and removed_<name> and
    added_<name>, the digests of the paragraphs that only the base or only the other text has.

    Results replace input columns of the same name. Null texts count as empty ones. Equal texts have equal fingerprints, and so have texts that
    hold the same paragraphs in another order. Repeated rows are compared one by one.
    """
    results = StructType().add("fingerprint", "string")
    for name in others.values():
        results.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
        results.add(f"removed_{name}", ArrayType(LongType())).add(f"added_{name}", ArrayType(LongType()))
    rest = [c for c in versions.schema if c.name not in {base, *others, *results.names}]
    schema = StructType(rest + results.fields)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, base):
            own = paragraph_digests(batch.column(base))
            columns = [batch.column(c.name) for c in rest] + [pa.array(fingerprints(*own), pa.string())]
            for column in others:
                other = paragraph_digests(batch.column(column))
                pair, digest, side = differing(own, other)
                differ = np.bincount(pair, minlength=batch.num_rows)
                total = np.diff(own[1]) + np.diff(other[1])
                near = np.where(total > 0, (total - differ) / np.maximum(total + differ, 1), 1.0)
                columns += [pa.array(fingerprints(*other), pa.string()), pa.array(near)]
                for sign in (1, -1):
                    at = np.flatnonzero(side == sign)
                    at = at[np.argsort(pair[at], kind="stable")]
                    bounds = np.searchsorted(pair[at], np.arange(batch.num_rows + 1))
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(digest[at].view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return ta.text_rows(versions).mapInArrow(compared, schema)


def with_next_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, text and next_text: the text of the document with the next larger id; after the last comes the first.

    Documents are dealt into ranges of ids of about equal size. The first document of each range
    visits the range before it too, so each text moves once. Rows without an id come first, and
    rows with equal ids follow each other in the order of their texts. A null text counts as empty.
    The Spark driver holds about ten ids for each range.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("place", place)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // RANGE_BYTES
    least, inner = texts.agg(F.min("place"), F.percentile_approx("place", [i / parts for i in range(1, parts + 1)], 10 * parts)).first()
    cuts = np.array(sorted({least, *(inner or [])} - {None}), np.int64)

    @F.pandas_udf("array<long>")
    def seats(places: pd.Series) -> pd.Series:
        """Twice the number of the document's range; the first also gets an odd number for the range before."""
        own = np.searchsorted(cuts, places, side="right") - 1
        return pd.Series([[2 * r] if cuts[r] != p else [2 * r, 2 * ((r - 1) % len(cuts)) + 1] for r, p in zip(own.tolist(), places)])

    seated = texts.withColumn("seat", F.explode(seats("place"))).withColumn("visits", F.col("seat") % 2)
    order = Window.partitionBy(F.floor(F.col("seat") / 2)).orderBy("visits", "place", "text")
    return seated.withColumn("next_text", F.lead("text").over(order)).where("visits = 0").select("doc_id", "text", "next_text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document, and compare it with the next one and with a version whose second half is the next one's beginning."""
    pairs = with_next_text(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = F.concat(F.expr("left(text, n_chars - n_chars div 2)"), F.expr("left(next_text, n_chars div 2)"))
    versions = pairs.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    found = compare_versions(versions, "text", {"edited": "edited", "next_text": "next"})
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
