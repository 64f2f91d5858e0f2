"""Resampling towards a target collection, against a plain count of every n-gram."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from ferrule.llm.resampling import interned, resample, span_keys

SCHEMA = "doc_id long, text string, score string, rank string"


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def expected(rows, target, percent, min_words, buckets):
    bucket = lambda x: zlib.crc32(x.encode()) % buckets
    corpus = Counter(bucket(x) for _, text in rows for x in grams(text)[1])
    wanted = Counter(bucket(x) for text in target for x in grams(text)[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    out = {}
    for i, text in rows:
        own = grams(text)[1]
        weight = sum(gain(bucket(x)) for x in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, text in rows if grams(text)[0] >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        out[i][3] = rank
    return out


def test_scores_and_ranks_match_a_plain_count(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["La", "é", "the", "Wörter", "x1", "漢字", "co-op", "A"]) + rng.choice(["", ",", "\n", "b", "Ö"])
    rows = [(i, " ".join(word() for _ in range(rng.randrange(30)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " .,;\t"), (63, rows[3][1]), (64, "x1 " * 40_000), (65, "solo")]
    target = ["the the x1 la", None, "", "é 漢字 é"]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    got = resample(table, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, min_words=8, buckets=50)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == expected(rows, target, 30, 8, 50)


def test_keys_are_xxhash64():
    raw = random.Random(1).randbytes(3000)
    starts = np.arange(0, 2900, 7)
    ends = starts + np.arange(len(starts)) % 45
    assert span_keys(np.frombuffer(raw, np.uint8), starts, ends).tolist() == [xxhash.xxh64_intdigest(raw[a:b]) for a, b in zip(starts, ends)]


def test_equal_keys_with_other_bytes_get_other_slots(monkeypatch):
    from ferrule.llm import resampling

    monkeypatch.setattr(resampling, "span_keys", lambda data, starts, ends: ((ends - starts) % 2).astype(np.uint64))
    raw = b"aa bb aa ccc bb ddd aa"
    spans = [m.span() for m in re.finditer(rb"\w+", raw)]
    slot, first = interned(np.frombuffer(raw, np.uint8), *np.array(spans).T)
    assert [raw[slice(*spans[first[s]])] for s in slot] == raw.split()
    assert len(first) == 4


def test_empty_tables_missing_and_repeated_ids(spark):
    empty, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a b",)], "text string")
    assert resample(empty, target).collect() == []
    rows = [(None, "a b c", "", ""), (1, "a b c", "", ""), (1, "a b c", "", ""), (2, None, "", "")]
    got = resample(spark.createDataFrame(rows, SCHEMA), target.limit(0), percent=100, min_words=2).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got) == [(0, 0), (1, 1), (1, 2), (2, 0)]
