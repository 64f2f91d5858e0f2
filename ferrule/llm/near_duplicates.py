"""Near-duplicate documents by SetSketch registers.

A register holds the smallest of exponentially distributed hashes of a document's
shingles, rounded down on an exponential scale. Registers of two parts merge by their
maximum, and equal registers are likely where the sets are alike. Bands of registers
propose pairs, a likelihood test on all registers drops the hopeless ones, and the
full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ferrule.llm import textarrays as ta
from ferrule.llm.links import links_within, sharing
from ferrule.operators.components import connected

WORDS = 5
BANDS, ROWS = 24, 5
#: Registers of the scale: register k stands for a smallest hash of about STEP ** -k.
STEP = 1.001
_RATE = 20.0
#: Shingles and documents of one block where the documents of a crowded band are compared block by block.
BLOCK_SHINGLES, BLOCK_NODES = 200_000, 1_000
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A-Z count as lower case. A text of one to four words has its whole sequence as
    its only shingle; a null text or one without words has none.
    """
    data, bounds = ta.text_bytes(texts)
    data = ta.lowered(data)
    starts, ends, index = ta.words(data, bounds)
    symbols = ta.span_hashes(data, starts, ends)
    full = ta.window_hashes(symbols, WORDS)
    out = []
    for a, b in zip(index[:-1], index[1:]):
        if b - a >= WORDS:
            own = np.sort(full[a : b - WORDS + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            out.append(ta.window_hashes(symbols[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.uint32(0xFFFFFFFF))
    for at in range(0, len(x), 2048):
        y = x[None, at : at + 2048] * _FACTORS[:, None]
        y ^= y >> np.uint32(15)
        y *= np.uint32(0x2C1B3C6D)
        y += _TERMS[:, None]
        np.minimum(least, y.min(axis=1), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / _RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(STEP)), 0, 65535).astype(np.uint16)


_SKETCH = pa.schema([
    ("id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
    ("registers", pa.binary()), ("bands", pa.list_(pa.int64())),
])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.slices(batches, "text"):
        rows = []
        for own in shingle_sets(batch.column("text")):
            if not len(own):
                rows.append((0, 0, 0, None, None))
                continue
            r = registers(own)
            bands = ta.window_hashes(r.astype(np.uint64) + np.uint64(1), ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)
            rows.append((len(own), int(own.sum().view(np.int64)), int(np.bitwise_xor.reduce(ta.mix(own)).view(np.int64)), r.tobytes(), ta.mix(bands).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, t.type) for x, t in zip(zip(*rows), list(_SKETCH)[1:]))], schema=_SKETCH)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.slices(batches, "text"):
        own = pa.array([x.view(np.int64) for x in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), own], ["id", "shingles"])


def _may_link(share: float):
    """Whether the most likely similarity of two sketched sets reaches a share.

    With known set sizes, the counts of registers that are larger, smaller and equal
    have a log-likelihood that is concave in the similarity, so its slope at `share`
    tells on which side its maximum lies.
    """

    @F.pandas_udf("boolean")
    def test(left: pd.Series, right: pd.Series, n_left: pd.Series, n_right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (left, right))
        more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
        same = a.shape[1] - more - less
        u = (n_left / (n_left + n_right)).to_numpy()
        v = 1 - u
        scale = (STEP - 1) / STEP
        chance = lambda x: -np.log1p(-np.maximum(x, 1e-9) * scale) / np.log(STEP)
        slope = lambda x: scale / (1 - np.maximum(x, 1e-9) * scale) / np.log(STEP)
        p, q = chance(u - v * share), chance(v - u * share)
        dp, dq = -v * slope(u - v * share), -u * slope(v - u * share)
        return pd.Series(more * dp / p + less * dq / q - same * (dp + dq) / np.maximum(1 - p - q, 1e-9) >= 0)

    return test


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of left shares with each set of right."""
    values = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1])) if len(values) else values
    out = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        has = np.zeros((len(left) + len(right), 4096), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        out += (has[: len(left)] @ has[len(left) :].T).astype(np.int64)
    return out


def _links_of_blocks(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For rows (key, node, component, trait), a link of any two components that have one under a key.

    Each key's documents are dealt into blocks of bounded size and each two blocks meet in
    one group, so a document travels once for each block, not once for each partner.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first = group["part"] == group["part"].min()
        x, y = group[first], group if first.all() else group[~first]
        common = common_counts(list(x["shingles"]), list(y["shingles"]))
        total = x["shingles"].str.len().to_numpy()[:, None] + y["shingles"].str.len().to_numpy() - common
        c, d = x["component"].to_numpy(), y["component"].to_numpy()
        i, j = np.nonzero((common * 100 >= total * percent) & (c[:, None] != d))
        links = pd.DataFrame({"a": x["node"].to_numpy()[i], "b": y["node"].to_numpy()[j], "c": c[i], "d": d[j]})
        return links.drop_duplicates(["c", "d"])[["a", "b"]]

    blocks = F.ceil(F.greatest(F.sum("trait.n") / BLOCK_SHINGLES, F.count("*") / BLOCK_NODES)).cast("int")
    dealt = crowded.join(crowded.groupBy("key").agg(blocks.alias("parts")), "key").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "component")
    whole = met.join(sets.select(F.col("id").alias("node"), "shingles"), "node")
    return whole.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose five-word shingle sets are alike.

    Two documents are linked if 100 * shared shingles >= percent * all their shingles;
    linked documents, directly or through others, form a group. See shingle_sets for
    what a document's set is. Empty sets are linked with nothing.

    Returns doc_id, n_shingles, component_id (the smallest id of the group) and kept
    (true for the document that has this id), one row for each input row. Rows with
    equal ids share a group and are all kept or all dropped. Rows without an id are
    groups of their own: component_id is null and kept is true. Other columns are
    ignored.

    Equal sets are merged before any pair is formed. Then each band compares its members
    with one leader; links_within says what happens to those that stay apart. Where they are
    many, whole blocks of them are compared at once.
    """
    texts = ta.text_rows(documents).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = texts.mapInArrow(_sketches, "id long, n long, set_a long, set_b long, registers binary, bands array<long>").checkpoint()
    full = sketches.where("n > 0 AND id IS NOT NULL")
    same = full.groupBy("set_a", "set_b", "n").agg(F.min("id").alias("leader"))
    equal = full.join(same, ["set_a", "set_b", "n"]).select("id", "leader")

    leaders = full.join(same.select(F.col("leader").alias("id"), "n", "set_a", "set_b"), ["id", "n", "set_a", "set_b"]).dropDuplicates(["id", "n", "set_a", "set_b"])
    members = sharing(leaders.select(F.explode("bands").alias("key"), F.col("id").alias("node"))).checkpoint()

    sets = texts.join(members.select(F.col("node").alias("id")).distinct(), "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>")
    sets = sets.join(leaders.select("id", "registers", "n"), "id").where(F.size("shingles") == F.col("n")).dropDuplicates(["id"]).checkpoint()

    def linked(pairs: DataFrame, quick: bool) -> DataFrame:
        """Pairs (a, b) whose full sets are alike enough; if quick, of those that look close to it."""
        small = sets.select("id", "n", "registers")
        left, right = (small.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}")) for x in "ab")
        hopeful = pairs.join(left, "a").join(right, "b").where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        hopeful = hopeful.where(_may_link(percent / 100 - (0.03 if quick else 0.2))("r_a", "r_b", "n_a", "n_b")).select("a", "b")
        whole = sets.select("id", "shingles")
        both = hopeful.join(whole.select(F.col("id").alias("a"), F.col("shingles").alias("s_a")), "a").join(whole.select(F.col("id").alias("b"), F.col("shingles").alias("s_b")), "b")
        common = F.size(F.array_intersect("s_a", "s_b"))
        return both.where(common * 100 >= (F.size("s_a") + F.size("s_b") - common) * percent).select("a", "b")

    def traits(nodes: DataFrame) -> DataFrame:
        """Size of a set and what it can share with others: its shingles that another set here has."""
        own = sets.join(nodes.withColumnRenamed("node", "id"), "id").select("id", F.explode("shingles").alias("shingle"))
        alone = own.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("id").alias("node")).where("sets = 1").groupBy("node").agg(F.count("*").alias("alone"))
        counted = sets.select(F.col("id").alias("node"), "n").join(nodes, "node").join(alone, "node", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))
        counted = counted.where(F.col("alone") * 100 <= F.col("n") * (100 - percent))
        return counted.select("node", (F.col("alone") / F.col("n")).alias("odd"), F.struct("n", (F.col("n") - F.col("alone")).alias("shared")).alias("trait"))

    def possible(x: Column, y: Column) -> Column:
        common = F.least(x["shared"], y["shared"])
        return common * 100 >= (x["n"] + y["n"] - common) * percent

    links = links_within(members, linked, traits, possible, lambda crowded: _links_of_blocks(crowded, sets, percent)).unionByName(equal.select(F.col("leader").alias("a"), F.col("id").alias("b")))
    groups = connected(links)
    return (
        sketches.select("id", "n").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-copies, and whether it is the one that stays."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
