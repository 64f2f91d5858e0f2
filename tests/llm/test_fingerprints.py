"""Fingerprints: recovered paragraphs against plain set differences, and the order of documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ferrule.llm import fingerprints as fp


def made_texts(seed, n=40):
    """Invented texts: versions of each other, odd rows and very different lengths."""
    rng = random.Random(seed)
    line = lambda: " ".join(rng.choice(["la", "é", "Wörter", "漢字", "x"]) + rng.choice("abcdef") for _ in range(rng.randrange(1, 15)))
    texts = ["\n".join(line() for _ in range(rng.choice([1, 3, 30, 400]))) for _ in range(n)]
    texts += [t[: len(t) // 2] + line() for t in texts[:10]] + [texts[0], None, "", " \n\t", "one"]
    rng.shuffle(texts)
    return texts


def sets(texts):
    digests, index = fp.paragraph_digests(pa.array(texts, pa.string()))
    return (digests, index), [set(digests[a:b].tolist()) for a, b in zip(index[:-1], index[1:])]


@pytest.mark.parametrize("seed", range(4))
def test_peeling_recovers_the_exact_difference(seed):
    (left, a), (right, b) = sets(made_texts(seed)), sets(made_texts(seed + 2)[::-1] if seed % 2 else made_texts(seed)[::-1])
    pair, digest, side = fp.differing(left, right)
    found = sorted(zip(pair.tolist(), digest.tolist(), side.tolist()))
    assert found == sorted([(i, d, 1) for i, (x, y) in enumerate(zip(a, b)) for d in x - y] + [(i, d, -1) for i, (x, y) in enumerate(zip(a, b)) for d in y - x])


def test_an_edit_changes_the_paragraphs_around_it_only():
    words = [f"w{i}" for i in range(400)]
    _, (old, new, spaced) = sets([" ".join(words), " ".join(words[:200] + ["new"] + words[200:]), "  ".join(words)])
    assert len(old) > 60 and len(old ^ new) <= 4 and old == spaced


def test_versions_are_compared_in_a_table_with_odd_rows_and_clashing_names(spark):
    left, right = made_texts(1), made_texts(1)[1:] + [None]
    schema = "id long, `fingerprint x` string, near_new int, old string, new string"
    rows = [(i, "c", i, *x) for i, x in enumerate(zip(left, right))]
    got = {r.id: r for r in fp.compare_versions(spark.createDataFrame(rows, schema), "old", {"new": "new"}).collect()}
    (_, a), (_, b) = sets(left), sets(right)
    unsigned = lambda x: set(np.array(x, np.int64).view(np.uint64).tolist())
    for i, (x, y) in enumerate(zip(a, b)):
        r = got[i]
        assert (unsigned(r.removed_new), unsigned(r.added_new)) == (x - y, y - x)
        assert r.near_new == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0)
        assert (r.fingerprint == r.new_fingerprint) == (x == y) and r["fingerprint x"] == "c"
    assert fp.compare_versions(spark.createDataFrame([], schema), "old", {"new": "new"}).collect() == []


@pytest.mark.parametrize("size", [40, 1 << 25])
def test_next_text_follows_the_ids_and_wraps_around(spark, monkeypatch, size):
    monkeypatch.setattr(fp, "RANGE_BYTES", size)
    ids = random.Random(3).sample([-(1 << 62), -5, 1 << 60, (1 << 60) + 1, *range(100, 160, 3)], 24)
    rows = [(i, None if i % 9 == 0 else f"text {i}", "clash") for i in ids]
    got = {r.doc_id: (r.text, r.next_text) for r in fp.with_next_text(spark.createDataFrame(rows, "doc_id long, text string, seat string").repartition(5)).collect()}
    text, order = {i: t or "" for i, t, _ in rows}, sorted(ids)
    assert got == {i: (text[i], text[j]) for i, j in zip(order, order[1:] + order[:1])}


def test_one_document_empty_tables_and_missing_ids(spark):
    schema = "doc_id long, text string"
    following = lambda rows: sorted((r.text, r.next_text) for r in fp.with_next_text(spark.createDataFrame(rows, schema)).collect())
    assert following([]) == []
    assert following([(4, "a")]) == [("a", "a")]
    assert following([(None, "n"), (1, "b"), (1, "a")]) == [("a", "b"), ("b", "n"), ("n", "a")]
