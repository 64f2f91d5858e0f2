"""Edit distances against the plain table method, and line classes against all pairs."""

import random
from collections import Counter

import pytest

from ferrule.llm import lines as m


def changed(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        at, kind = rng.randrange(len(out) or 1), rng.randrange(3)
        out[at : at + (kind > 0)] = [rng.choice("abcdé")] if kind < 2 else []
    return "".join(out)


def test_banded_distance_matches_the_table_method():
    rng = random.Random(1)
    for most in (1, 2, 5):
        left = ["".join(rng.choice("abcdé") for _ in range(rng.randrange(0, 90))) + "x" for _ in range(700)]
        right = [changed(rng, x, rng.randrange(0, most + 4)) for x in left]
        expected = [min(most + 1, m._plain_distance(a, b, most)) for a, b in zip(left, right)]
        assert m.edit_distances(left, right, most).tolist() == expected
        assert len(set(expected)) == most + 2


def made_documents():
    """Invented lines with edited copies, short and empty lines, and odd rows."""
    rng = random.Random(2)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(30, 60))) for _ in range(14)]
    texts = ["\n".join(changed(rng, rng.choice(base), rng.randrange(0, 3)) for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    return texts + [None, "", "\n\n", "short\nshort", texts[0], base[0] + "\n" + base[0]]


@pytest.mark.parametrize("edits", [1, 2])
def test_common_lines_match_a_comparison_of_all_pairs(spark, edits):
    texts = made_documents()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")], "doc_id long, text string, line string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in m.remove_common_lines(table, max_edits=edits, min_chars=20, max_copies=4).collect()}
    assert got.pop(None)[0] == texts[0]
    known = sorted({x for t in texts if t for x in t.split("\n") if len(x) >= 20})
    group = {x: x for x in known}
    for i, x in enumerate(known):
        for y in known[:i]:
            if group[x] != group[y] and m._plain_distance(x, y, edits) <= edits:
                old, new = group[x], group[y]
                group = {k: new if g == old else g for k, g in group.items()}
    count = Counter(group[x] for t in texts if t for x in t.split("\n") if x in group)
    assert max(count.values()) > 8
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        kept = []
        for x in (t or "").split("\n"):
            g = group.get(x)
            if g is None or count[g] <= 4 or g not in seen:
                kept.append(x)
            seen.add(g)
        n = 0 if t is None else t.count("\n") + 1
        expected[i] = (None if t is None else "\n".join(kept), n, n - len(kept) if t is not None else 0)
    assert got == expected


def test_copies_with_two_changed_characters_are_thinned_out(spark):
    line = "all of them came with by or of the harbour"
    texts = [line] * 6 + [line.replace("or of", "as of")]
    got = m.remove_common_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(0, 0)] + [(i, 1) for i in range(1, 7)]


def test_exact_copies_of_short_lines_are_thinned_out(spark):
    texts = ["Share\n\n \t\nPrint"] * 7 + ["Shore\nPrint"]
    got = m.remove_common_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {0: texts[0]} | {i: "\n \t" for i in range(1, 7)} | {7: "Shore"}


def test_blocks_of_a_crowded_key_link_what_all_pairs_link(spark, monkeypatch):
    monkeypatch.setattr(m, "BLOCK_LINES", 7)
    rng = random.Random(3)
    lines = ["".join(rng.choice("abc") for _ in range(4)) + "d" * 30 for _ in range(40)]
    lines = sorted(set(lines))
    letters = [sum(1 << (ord(c) & 63) for c in set(x) if x.count(c) % 2) for x in lines]
    rows = [(5, i, i, t) for i, t in enumerate(letters)]
    texts = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = m._links_of_blocks(spark.createDataFrame(rows, "key long, node long, component long, trait long"), texts, 2).collect()
    expected = {(i, j) for j in range(len(lines)) for i in range(j) if m._plain_distance(lines[i], lines[j], 2) <= 2}
    assert {(min(r), max(r)) for r in got} == expected and len(expected) > 50


def test_empty_table(spark):
    assert m.remove_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
