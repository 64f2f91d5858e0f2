"""Stages of the corpus pipeline on invented documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_lines string, decoded string"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Invented documents: toxic ones use the word `vile`; some share a line, a passage of the benchmark or most of their text."""
    rng = random.Random(6)
    some = lambda n: " ".join(f"w{rng.randrange(120)}" for _ in range(n))
    item, common = some(30), "all rights reserved by the people who made this page"
    rows = [[i, f"{some(60)}.\n{common}\n{some(20)}."] for i in range(20)]
    rows += [[i, f"{some(40)}. You vile {some(3)}."] for i in range(20, 60)] + [[i, f"{some(50)}."] for i in range(60, 120)]
    rows += [[120, f"{some(9)} {item} {some(9)}"], [121, rows[70][1] + " end"], [122, rows[70][1]], [123, None], [124, ""], [125, " \t\n"], [126, " ".join(f"z{i}" for i in range(60_000))]]
    rows += [rows[80]]
    return {
        "documents": ([(i, t, "en", "made", len(t or ""), "own", "own") for i, t in rows], SCHEMA),
        "labels": ([(i, 1, int(20 <= i < 60)) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }


def test_stages_keep_clean_documents_and_drop_the_planted_ones(spark, corpus, tmp_path):
    for name, (rows, schema) in corpus.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    given = {r[0]: r[1] for r in corpus["documents"][0]}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = {"toxicity": set(range(20, 60)), "line dedup": set(), "near-dedup": {121, 122}, "decontamination": {120}, "encoding": set()}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        kept = spark.read.parquet(f"{tmp_path}/{i}")
        before, after = ({r.doc_id for r in t.collect()} for t in (docs, kept))
        clean = before - after - gone[name]
        assert gone[name] <= before - after and len(clean) <= (2 if name == "toxicity" else 0), name  # a learned score may err
        if name == "line dedup":
            changed = {r.doc_id for r in kept.collect() if r.text != given[r.doc_id]}
            assert changed == set(range(1, 20)) and all(r.n_chars == len(r.text or "") for r in kept.collect())
        if name != "encoding":
            assert kept.columns == docs.columns and {r.n_lines for r in kept.collect()} == {"own"}
        docs = kept
    assert {r.decoded for r in docs.collect()} == {"own"} and all(r.exact for r in docs.collect())
    assert {tuple(sorted(r.asDict().items(), key=str)) for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "exact").collect()} == {
        tuple(sorted(r.asDict().items(), key=str)) for r in docs.select("doc_id", "exact").collect()}


def test_an_empty_corpus_stays_empty(spark, corpus, tmp_path):
    for name, (_, schema) in corpus.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    """Sets of 100 shingles of which 90 are shared: a similarity of 90 / 110 = 0.82."""
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:94] + [f"x{i}" for i in range(10)]), " ".join(f"y{i}" for i in range(104))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {0, 2}
