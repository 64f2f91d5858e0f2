"""Benchmark matches against a search that tries every alignment."""

import itertools
import random
import re

import pytest

from ferrule.llm import decontamination as d


def test_masks_hit_every_window_with_changed_tokens():
    for changed in itertools.combinations(range(d.WINDOW), d.CHANGED):
        assert any(not {at + i for i in mask} & set(changed) for mask in d.MASKS for at in range(d.WINDOW - d.SPAN + 1))


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_matches_every_alignment(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(d, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    items = [some(1 + i if i < 14 else rng.randrange(13, 40)) for i in range(30)]
    documents = []
    for i in range(120):
        part = list(items[i % 30])
        for _ in range(rng.randrange(5)):
            part[rng.randrange(len(part))] = "new"
        cut = rng.randrange(0, 8)
        documents.append(some(rng.randrange(30)) * (i % 4 > 0) + part[cut:] + some(rng.randrange(10)))
    texts = [", ".join(x).upper() for x in documents] + [None, "", "one two", " ".join(items[1]), " ".join(items[1])]

    def shares(doc, item):
        width = min(len(item), d.WINDOW)
        for begin in range(-len(item), len(doc)):
            same = [doc[begin + i] == w for i, w in enumerate(item) if 0 <= begin + i < len(doc)]
            if any(sum(same[i : i + width]) >= width - (2 if width > 8 else 1 if width > 4 else 0) for i in range(len(same) - width + 1)):
                return True
        return False

    words = [[w for w in re.split(r"\W+", (t or "").lower()) if w] for t in texts]
    expected = {(i, j) for i, w in enumerate(words) for j, item in enumerate(items) if shares(w, item)}
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, seed string")
    bench = spark.createDataFrame([(j, " ".join(x)) for j, x in enumerate(items)] + [(90, None), (91, "not there"), (92, " ,"), (3, " ".join(items[3]))], "item_id long, text string")
    got = d.contaminated(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(expected) > 60
    assert len({(r.doc_id, r.item_id) for r in got}) == len(got)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert d.contaminated(documents, bench).collect() == []
    assert d.contaminated(documents.limit(0), documents.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_a_very_long_text_is_searched_to_its_end(spark):
    item = " ".join(f"q{i}" for i in range(13))
    rows = [(1, "w " * 300_000 + item), (None, item), (2, "w " * 1000)]
    got = d.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.begin, r.n_same) for r in got} == {(1, 300_000, 13), (None, 0, 13)}
