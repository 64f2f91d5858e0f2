"""Held-out accuracy and sentence finding of the toxicity model on invented texts."""

import random

import numpy as np

from ferrule.llm import toxicity as t


def made_rows(n, seed):
    """Invented documents; the made-up words grub and snarl make a document toxic."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sentences = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 12))) for _ in range(rng.randrange(1, 9))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            k = rng.randrange(len(sentences))
            sentences[k] += rng.choice([" grub", " SNARL, you"])
        rows.append((i, ". ".join(sentences) + ".", toxic))
    return rows


def test_held_out_documents_and_sentences(spark):
    rows = made_rows(1500, 1)
    documents = spark.createDataFrame([r[:2] for r in rows] + [(-1, None), (-2, ""), (-3, "... !!"), (None, "a grub.")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(-1, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in t.score(documents, t.train(documents, labels)).collect()}
    assert len(got) == 1504
    held = {r.doc_id for r in documents.where(t.held_out(documents.doc_id)).collect()}
    right = [(got[i].score >= t.THRESHOLD) == bool(y) for i, _, y in rows if i in held]
    assert len(right) > 250 and np.mean(right) > 0.95
    for i, text, toxic in rows:
        if toxic and i in held and got[i].offending:
            found = [text.encode()[s.begin : s.end].decode().lower() for s in got[i].offending]
            assert any("grub" in s or "snarl" in s for s in found)
    assert [got[i].score for i in (-1, -2, -3)] == [0, 0, 0]


def test_a_capped_sample_keeps_the_share_of_toxic_documents(spark):
    """One document in ten with the same text is toxic, whatever number of clean ones is taken."""
    documents = spark.createDataFrame([(i, "maybe") for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)], "doc_id long, toxic int")
    for sample in ((4000, 2500), (150, 2500)):
        assert abs(t.score(documents.limit(1), t.train(documents, labels, sample)).first().score - 0.1) < 0.03


def test_without_labels_of_both_kinds(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert all(r.score < t.THRESHOLD for r in t.score(documents, t.train(documents, labels)).collect())
    assert t.score(documents.limit(0), t.train(documents, labels.limit(0))).collect() == []
