"""Repeated passages and byte strings against a search that compares every window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ferrule.llm.bytespans import remove_repeated_bytes
from ferrule.llm.passages import remove_repeated_passages


def made_texts(seed):
    """Invented texts with shared passages, copies, repeats within a text and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["la", "é", "the", "Wörter", "x", "zz", "漢字", "and,"]) + rng.choice("abcdef")
    some = lambda n: " ".join(word() for _ in range(n))
    shared, line = some(18), some(9)
    texts = [f"{some(rng.randrange(12))} {shared}\n{some(rng.randrange(9))}" for _ in range(8)]
    texts += [texts[0], texts[0], f"{line} {line}\t{line}", "a " * 40, None, "", " ", "one", shared[:30], f"  {line}\n\n{shared}  "]
    texts += [" " + some(14) + "\x0b" + line, "ab" * 30]
    return texts


def covered(items, length):
    """For each sequence of items, which are covered by a window that occurs twice."""
    count = Counter(tuple(x[i : i + length]) for x in items for i in range(len(x) - length + 1))
    out = []
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if count[tuple(x[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out.append(gone)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_passages_match_a_search_of_all_windows(spark, seed):
    texts = made_texts(seed)
    rows = [(i, t, "clash", b"x") for i, t in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, block string, kept binary"), words=7)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    expected = {
        i: (len(w), sum(g), " ".join(x for x, y in zip(w, g) if not y).encode())
        for i, (w, g) in enumerate(zip(words, covered(words, 7)))
    }
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in got.collect()} == expected


@pytest.mark.parametrize("seed", range(3))
def test_byte_spans_match_a_search_of_all_windows(spark, seed):
    texts = made_texts(seed)
    got = remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=20)
    data = [(t or "").encode() for t in texts]
    expected = {}
    for i, (b, g) in enumerate(zip(data, covered(data, 20))):
        spans = [m.span() for m in re.finditer("1+", "".join("01"[x] for x in g))]
        expected[i] = (len(b), sum(g), spans, bytes(x for x, y in zip(b, g) if not y))
    assert {r.doc_id: (r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got.collect()} == expected


def test_many_blocks_and_buckets_give_the_same_result(spark, monkeypatch):
    from ferrule.llm import repeats

    table = spark.createDataFrame(list(enumerate(made_texts(5) * 3)), "doc_id long, text string")
    digest = lambda: sorted((r.doc_id, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_passages(table, words=7).collect())
    one = digest()
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 300)
    monkeypatch.setattr(repeats, "BUCKET_SYMBOLS", 500)
    assert digest() == one


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    assert remove_repeated_bytes(spark.createDataFrame([], schema)).collect() == []
    rows = remove_repeated_passages(spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], schema), words=3).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in rows) == [(False, 3), (False, 3), (True, 3)]
