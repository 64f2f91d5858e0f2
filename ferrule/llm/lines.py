"""Line deduplication that also finds lines with a few changed characters.

Segment-partition join: a line is cut into max_edits + 1 segments. A line within that
many edits holds at least one of them unchanged, at nearly the same place. So lines
are paired through the hashes of their segments and of the substrings where another
line's segments may lie, and a banded bit-parallel edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ferrule.llm import textarrays as ta
from ferrule.llm.links import links_within
from ferrule.operators.components import connected

#: Hashes of lines that may have partners are sent to every executor up to this number; more are joined by a shuffle.
BROADCAST_LINES = 1_000_000
#: Bytes of text whose segment keys one task compares.
BUCKET_BYTES = 8 << 20
#: Characters and lines of one block where the lines of a crowded key are compared block by block.
BLOCK_CHARS, BLOCK_LINES = 1 << 20, 1_000


def edit_distances(left: list[str], right: list[str], most: int) -> np.ndarray:
    """Edit distance of each pair of texts, or most + 1 where it is larger (most < 32).

    One machine word holds the vertical differences of a band around the diagonal, and
    all pairs of a group advance by one character together.
    """
    out = np.full(len(left), most + 1)
    a_size, b_size = (np.array([len(x) for x in side], np.int64) for side in (left, right))
    near = np.flatnonzero((np.abs(a_size - b_size) <= most) & (np.minimum(a_size, b_size) > most))
    for i in np.flatnonzero(np.minimum(a_size, b_size) <= most):
        out[i] = _plain_distance(left[i], right[i], most)
    near = near[np.argsort(b_size[near])]
    at = 0
    while at < len(near):
        end = at + max(1, (1 << 20) // (int(b_size[near[min(len(near) - 1, at + 2048)]]) + 1))
        part = near[at : min(end, at + 2048)]
        out[part] = _banded([left[i] for i in part], [right[i] for i in part], a_size[part], b_size[part], most)
        at += len(part)
    return np.minimum(out, most + 1)


def _plain_distance(a: str, b: str, most: int) -> int:
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _codes(texts: list[str], width: int, fill: int) -> np.ndarray:
    out = np.full((len(texts), width), fill, np.uint32)
    for i, text in enumerate(texts):
        own = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        out[i, : len(own)] = own
    return out


def _banded(left: list[str], right: list[str], m: np.ndarray, n: np.ndarray, most: int) -> np.ndarray:
    u = np.uint64
    one, top = u(1), u(63)
    columns = int(n.max())
    a = np.pad(_codes(left, columns + most, 0xFFFFFFFE), ((0, 0), (most, most)), constant_values=0xFFFFFFFE)
    b = _codes(right, columns, 0xFFFFFFFF)
    up = np.full(len(left), ~u(0) << u(63 - most))
    down = np.zeros(len(left), np.uint64)
    distance = np.full(len(left), most)
    for j in range(columns):
        match = np.zeros(len(left), np.uint64)
        for d in range(2 * most + 1):  # row j - most + d of the left text
            match |= (a[:, j + d] == b[:, j]).astype(np.uint64) << u(63 - 2 * most + d)
        diagonal = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(diagonal | up), diagonal & up
        slanted = j < m - most
        turn = np.clip(62 - (j - (m - most)), 0, 62).astype(np.uint64)
        along = ((more >> turn) & one).astype(np.int64) - ((less >> turn) & one).astype(np.int64)
        step = np.where(slanted, 1 - (diagonal >> top).astype(np.int64), along)
        distance += np.where(j < n, step, 0)
        up, down = less | ~((diagonal >> one) | more), (diagonal >> one) & more
    return distance


def _spans(texts: pa.Array, min_chars: int, short: bool = False) -> tuple[np.ndarray, ...]:
    """Bytes of all texts; of each line with min_chars characters or more (if short, also of each
    other line that is more than ASCII white space) the text, the place in it, begin and end; the number of characters before each byte; and where characters begin."""
    data, bounds = ta.text_bytes(texts)
    feeds = np.flatnonzero(data == 10)
    count = 1 + np.diff(np.searchsorted(feeds, bounds))
    starts, ends = np.sort(np.concatenate((bounds[:-1], feeds + 1))), np.sort(np.concatenate((bounds[1:], feeds)))
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begins = (data & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(begins)))
    taken = before[ends] - before[starts] >= min_chars
    if short:
        solid = np.concatenate(([0], np.cumsum((data != 32) & ((data < 9) | (data > 13)))))
        taken |= solid[ends] > solid[starts]
    return data, text[taken], place[taken], starts[taken], ends[taken], before, np.append(np.flatnonzero(begins), len(data))


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64 bits for each line that say which characters it holds an odd number of times. An
    edit changes at most two of them. Characters count by their first byte, modulo 64."""
    bits = np.where((data & 0xC0) != 0x80, np.uint64(1) << (data & 63).astype(np.uint64), np.uint64(0))
    so_far = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)))
    return (so_far[ends] ^ so_far[starts]).view(np.int64)


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray, begins: np.ndarray, most: int) -> np.ndarray:
    """Hashes of each line's own segments and of the places where a shorter line's may lie."""
    parts, first, size = most + 1, before[starts], before[ends] - before[starts]
    froms, tos, salts = [], [], []
    for shorter in range(most + 1):
        length = size - shorter
        base, wide = length // parts, length % parts  # the last `wide` segments have one character more
        for i in range(parts):
            start = base * i + np.maximum(0, wide - (parts - i))
            width = base + (wide >= parts - i)
            for shift in range(max(-i, shorter - (most - i)), min(i, shorter + most - i) + 1):
                froms.append(begins[first + start + shift])
                tos.append(begins[first + start + shift + width])
                salts.append(length * parts + i)
    return ta.mix(ta.span_hashes(data, np.stack(froms), np.stack(tos)) + np.stack(salts).astype(np.uint64)).T


def _within(most: int):
    @F.pandas_udf("boolean")
    def test(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(edit_distances(left.tolist(), right.tolist(), most) <= most)

    return test


def _scan(documents: DataFrame, min_chars: int, most: int, kind: str, buckets: int = 1) -> DataFrame:
    """Lines of documents (doc, text) by their hash: with their places, segment keys or text.

    Keys and their lines are packed: one row holds those that a slice of texts has for a bucket."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            data, text, place, starts, ends, before, begins = _spans(batch.column("text"), min_chars, kind == "place")
            line = ta.span_hashes(data, starts, ends).view(np.int64)
            if kind == "place":
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(text)), pa.array(place, pa.int32()), pa.array(line)], ["doc", "place", "line_id"])
                continue
            line, at = np.unique(line, return_index=True)
            starts, ends = starts[at], ends[at]
            if kind == "text":
                texts = pa.array([data[a:b].tobytes().decode() for a, b in zip(starts, ends)], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(line), pa.array(_letters(data, starts, ends)), texts], ["line_id", "letters", "line"])
            else:
                keys = _keys(data, starts, ends, before, begins, most)
                keys, nodes = keys.ravel(), line.repeat(keys.shape[1])
                bucket = (keys % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                own, at = np.unique(bucket[order], return_index=True)
                packed = ([x.tobytes() for x in np.split(values[order], at[1:])][: len(own)] for values in (keys, nodes))
                yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "keys", "nodes"])

    columns = {"place": f"doc {documents.schema['doc'].dataType.simpleString()}, place int, line_id long", "text": "line_id long, letters long, line string", "key": "bucket int, keys binary, nodes binary"}
    return documents.mapInArrow(scanned, columns[kind])


def _shared(bucket: pa.Table) -> pa.Table:
    """The distinct rows (key, node) of a bucket whose key has more than one node."""
    keys, nodes = (np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in bucket[c]]) for c in ("keys", "nodes"))
    keys, nodes = _with_equals(keys, nodes, np.argsort(keys))
    order = np.lexsort((nodes, keys))
    order = order[np.append(True, (np.diff(keys[order]) != 0) | (np.diff(nodes[order]) != 0))[: len(order)]]  # copies of a line share all its keys
    keys, nodes = _with_equals(keys, nodes, order)
    return pa.table({"key": keys, "node": nodes})


def _with_equals(keys: np.ndarray, nodes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the rows in this order, which sorts them by key, those whose key stands there again."""
    same = np.diff(keys[order]) == 0
    kept = order[(np.append(same, False) | np.append(False, same))[: len(order)]]
    return keys[kept], nodes[kept]


def _links_of_blocks(crowded: DataFrame, texts: DataFrame, most: int) -> DataFrame:
    """For rows (key, node, component, trait), a link of any two components that have one under a key.

    Each key's lines are dealt into blocks of bounded size and each two blocks meet in one
    group, so a line travels once for each block, not once for each partner.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first = group["part"] == group["part"].min()
        x, y = group[first], group if first.all() else group[~first]
        odd = np.bitwise_count(x["trait"].to_numpy().view(np.uint64)[:, None] ^ y["trait"].to_numpy().view(np.uint64))
        i, j = np.nonzero((odd <= 2 * most) & (x["component"].to_numpy()[:, None] != y["component"].to_numpy()))
        if first.all():
            i, j = i[i < j], j[i < j]
        left, right = x["line"].to_numpy(), y["line"].to_numpy()
        near = edit_distances(left[i].tolist(), right[j].tolist(), most) <= most
        x, y = x.iloc[i[near]], y.iloc[j[near]]
        links = pd.DataFrame({"a": x["node"].to_numpy(), "b": y["node"].to_numpy(), "c": x["component"].to_numpy(), "d": y["component"].to_numpy()})
        return links.drop_duplicates(["c", "d"])[["a", "b"]]

    lines = crowded.join(texts.select(F.col("line_id").alias("node"), "line"), "node")
    blocks = F.ceil(F.greatest(F.sum(F.char_length("line")) / BLOCK_CHARS, F.count("*") / BLOCK_LINES)).cast("int")
    dealt = lines.join(lines.groupBy("key").agg(blocks.alias("parts")), "key").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "component", "trait", "line")
    return met.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def line_classes(documents: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Group the distinct lines of documents (doc, text) that are within max_edits edits of each other.

    Returns line_id and class_id for every line that has a partner, directly or through others.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keys = _scan(documents, min_chars, max_edits, "key", 1 + size // BUCKET_BYTES)
    members = keys.groupBy("bucket").applyInArrow(_shared, "key long, node long").checkpoint()
    wanted = members.select(F.col("node").alias("line_id")).distinct()
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = _scan(documents, min_chars, max_edits, "text").join(wanted, "line_id", "left_semi").dropDuplicates(["line_id"]).checkpoint()

    def confirmed(pairs: DataFrame, quick: bool) -> DataFrame:
        both = pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("x")), "a")
        both = both.join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("y")), "b")
        return both.where(F.abs(F.char_length("x") - F.char_length("y")) <= max_edits).where(_within(max_edits)("x", "y")).select("a", "b")

    def traits(nodes: DataFrame) -> DataFrame:
        return texts.join(nodes.withColumnRenamed("node", "line_id"), "line_id").select(F.col("line_id").alias("node"), F.xxhash64("line_id").alias("odd"), F.col("letters").alias("trait"))

    def possible(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(y)) <= 2 * max_edits

    return connected(links_within(members, confirmed, traits, possible, lambda crowded: _links_of_blocks(crowded, texts, max_edits))).select(F.col("node").alias("line_id"), F.col("component").alias("class_id"))


def remove_common_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_edits: int = 2, min_chars: int = 30, max_copies: int = 6,
) -> DataFrame:
    """Thin out lines that stand in the corpus more than max_copies times.

    Lines end at a line feed. The copies of a line are all lines in its class (see
    line_classes), in the same document too. Lines of fewer than min_chars characters have
    only exact copies, and those of them that are empty or ASCII white space always stay. Of a class with more than max_copies copies, only the first one stays, by id and
    then by place; smaller classes stay whole.

    Returns the input with the text changed and the columns n_lines and n_removed added
    (or replaced). A null text stays null with 0 lines; an empty text has one line. Rows
    without an id are left as they are. Rows with equal ids count as one document that is
    delivered more than once: the same lines go from each.
    """
    texts = ta.text_rows(documents).select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where("doc IS NOT NULL")
    lines = _scan(texts, min_chars, max_edits, "place").checkpoint()
    classes = line_classes(texts, max_edits, min_chars)
    copies = lines.groupBy("line_id").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place")).alias("first"))
    copies = copies.join(classes, "line_id", "left").withColumn("class_id", F.coalesce("class_id", "line_id"))
    common = copies.groupBy("class_id").agg(F.sum("n").alias("total"), F.min("first").alias("stays")).where(F.col("total") > max_copies)
    common = copies.select("line_id", "class_id").join(common, "class_id").select("line_id", "stays")
    gone = lines.select("doc", "place", "line_id").join(common, "line_id").where(F.struct("doc", "place") != F.col("stays"))
    gone = gone.groupBy(F.col("doc").alias(id_column)).agg(F.collect_set("place").alias("_gone"))

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    thinned = F.get(F.transform(F.array(F.split(text_column, "\n", -1)), kept), 0)  # splits a text once
    found = documents.drop("n_lines", "n_removed").join(gone, id_column, "left")
    return found.select(
        *(F.when(F.col("_gone").isNull(), F.col(c)).otherwise(thinned).alias(c) if c == text_column else F.col(c) for c in documents.columns if c not in ("n_lines", "n_removed")),
        F.coalesce(F.char_length(text_column) - F.char_length(F.replace(text_column, F.lit("\n"), F.lit(""))) + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col(text_column).isNotNull(), F.size("_gone")), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without its copies of lines that stand all over the corpus."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_common_lines(documents).select("doc_id", "n_lines", "n_removed", "text")
