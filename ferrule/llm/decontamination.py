"""Find benchmark passages in training documents, changed words included.

Spaced seeds: a mask looks at some places of a short window of tokens and ignores the
others, so a changed token in an ignored place doesn't hide a match. The masks below
hit every window of WINDOW tokens in which up to CHANGED tokens were replaced. Shorter items
have masks of their own, which share out all their tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 1 + max(map(max, MASKS))
WINDOW, CHANGED = 13, 2
#: Rows (40 bytes each) that are sent to every executor, at most; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Tokens of a text that are looked at together, so that work stays in proportion to its length.
STRETCH = 128


def tokens(text: Column) -> Column:
    """Lower-case words; white space and ASCII punctuation part them."""
    return F.split(F.lower(text), r"[\s\p{Punct}]+")


def changes(n_tokens: int) -> int:
    """How many replaced tokens an item, or a window of a longer one, may have."""
    return CHANGED if n_tokens >= 9 else 1 if n_tokens >= 5 else 0


def _seeds(words: Column, place: Column, masks: list[tuple[int, tuple[int, ...]]]) -> Column:
    """A hash for each mask at a place."""
    return F.array(*(F.xxhash64(F.lit(k), *(F.get(words, place + i) for i in mask)) for k, mask in masks))


def _short_masks(n_tokens: int) -> list[tuple[int, tuple[int, ...]]]:
    """Masks that share out an item's tokens. They are one more than its allowed changes, so one hits."""
    parts = changes(n_tokens) + 1
    return [(WINDOW * n_tokens + j, tuple(range(j, n_tokens, parts))) for j in range(parts)]


def _small(table: DataFrame) -> DataFrame:
    """The table, to be broadcast if it has BROADCAST_ROWS rows at most."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    A document holds an item if WINDOW consecutive tokens agree in the same order but for
    at most CHANGED replaced ones; an item of fewer tokens must stand there whole, with
    at most 2 replaced ones from 9 tokens on, 1 from 5 on and none below. Null texts and texts
    without tokens match nothing. benchmark has item_id and text.

    Returns one row for each pair: doc_id, item_id, begin (the place of the item's first
    token, counted in the document's tokens; below 0 if the document starts inside the
    item), n_same (agreeing tokens at that place) and n_tokens (of the item). Repeated rows
    count once. Other columns are ignored.
    """
    items = benchmark.select("item_id", F.array_remove(tokens(F.col("text")), "").alias("item")).where(F.size("item") > 0).distinct()
    long_masks = list(enumerate(MASKS))
    seeds = items.where(F.size("item") >= WINDOW).select("item_id", "item", F.explode(F.sequence(F.lit(0), F.size("item") - SPAN)).alias("at"))
    seeds = seeds.select("item_id", "at", F.explode(_seeds(F.col("item"), F.col("at"), long_masks)).alias("seed"))
    masks = long_masks if items.where(F.size("item") >= WINDOW).limit(1).count() else []
    for (n,) in items.where(F.size("item") < WINDOW).select(F.size("item")).distinct().collect():
        masks = masks + _short_masks(n)
        short = items.where(F.size("item") == n).select("item_id", F.lit(0).alias("at"), F.explode(_seeds(F.col("item"), F.lit(0), _short_masks(n))).alias("seed"))
        seeds = seeds.unionByName(short)
    if not masks:
        masks = long_masks

    words = documents.select(F.col(id_column).alias("doc_id"), F.array_remove(tokens(F.col(text_column)), "").alias("words")).where(F.size("words") > 0)
    start = F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRETCH))).alias("start")
    stretches = words.select("doc_id", "words", start).select("doc_id", "start", F.slice("words", F.col("start") + 1, STRETCH + WINDOW - 1).alias("part"))
    places = stretches.select("doc_id", "start", "part", F.explode(F.sequence(F.lit(0), F.least(F.size("part"), F.lit(STRETCH)) - 1)).alias("place"))
    probes = places.select("doc_id", (F.col("start") + F.col("place")).alias("place"), F.explode(_seeds(F.col("part"), F.col("place"), masks)).alias("seed"))
    aligned = probes.join(_small(seeds.distinct()), "seed").select(F.col("doc_id").alias("id"), "item_id", (F.col("place") - F.col("at")).alias("begin")).distinct().checkpoint()

    begin, n = F.col("begin"), F.size("item")
    around = F.slice("words", F.greatest(begin, F.lit(0)) + 1, n + F.least(begin, F.lit(0)))
    near = words.join(_small(aligned), F.col("doc_id").eqNullSafe(F.col("id"))).join(items, "item_id").withColumn("around", around)
    same = F.transform("around", lambda word, i: (word == F.get("item", i - F.least("begin", F.lit(0)))).cast("int"))
    width = F.least(n, F.lit(WINDOW))
    allowed = F.when(width >= 9, changes(9)).when(width >= 5, changes(5)).otherwise(changes(1))
    enough = F.exists(
        F.sequence(F.lit(1), F.size("same") - width + 1),
        lambda i: F.aggregate(F.slice("same", i, width), F.lit(0), lambda x, y: x + y) >= width - allowed,
    )
    found = near.select("doc_id", "item_id", "item", "begin", same.alias("same")).where(F.size("same") >= width).where(enough)
    best = F.max(F.struct(F.aggregate("same", F.lit(0), lambda x, y: x + y).alias("n_same"), (-F.col("begin")).alias("back"), n.alias("n")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("begin"), "best.n_same", F.col("best.n").alias("n_tokens"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the place and strength of each match."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
