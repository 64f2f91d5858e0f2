"""Near-duplicate groups against a comparison of all pairs, and the sketch against true similarities."""

import random
import re

import numpy as np

from ferrule.llm import near_duplicates as nd
from ferrule.operators.components import connected


def made_documents():
    """Invented texts: edited copies at many similarities, exact copies, short and empty rows."""
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        base = some(rng.randrange(40, 200))
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = "Edit"
            texts.append(" ".join(copy))
    texts += [texts[3], texts[3].upper(), None, "", " \n", "one two", "ONE  two", "one two three four five", "a a a a a a a a"]
    rng.shuffle(texts)
    return texts


def sets_of(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_groups_match_a_comparison_of_all_pairs(spark):
    texts = made_documents()
    sets = [sets_of(t) for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(table).collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(group) - 30


def test_crowded_bands_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_NODES", 5)
    rng = random.Random(5)
    sets = {i: sorted(rng.sample(range(60), rng.randrange(45, 60))) for i in range(40)}
    rows = [(7, i, i, (len(x), len(x))) for i, x in sets.items()]
    crowded = spark.createDataFrame(rows, "key long, node long, component long, trait struct<n long, shared long>")
    table = spark.createDataFrame(list(sets.items()), "id long, shingles array<long>")
    got = {tuple(sorted(r)) for r in nd._links_of_blocks(crowded, table, 85).collect()}
    alike = lambda x, y: 100 * len(set(x) & set(y)) >= 85 * len(set(x) | set(y))
    assert got == {(i, j) for j in sets for i in range(j) if alike(sets[i], sets[j])} != set()


def test_common_counts_of_long_and_empty_sets():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 20000, n)) for n in (0, 1, 900, 15000, 9000)]
    assert (nd.common_counts(sets[:2], sets[2:]) == [[len(np.intersect1d(x, y)) for y in sets[2:]] for x in sets[:2]]).all()
    assert (nd.common_counts(sets, sets) == [[len(np.intersect1d(x, y)) for y in sets] for x in sets]).all()


def test_odd_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    text = "a b c d e f g"
    got = nd.near_duplicates(spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_equal_registers_follow_the_similarity():
    rng = np.random.default_rng(1)
    shares = []
    for _ in range(60):
        x = rng.integers(0, 1 << 63, 1150, dtype=np.uint64)
        shares.append(np.mean(nd.registers(x[:1000]) == nd.registers(x[150:])))
    assert abs(np.mean(shares) - 850 / 1150) < 0.02


def test_registers_merge_by_their_maximum():
    x = np.random.default_rng(2).integers(0, 1 << 63, 5000, dtype=np.uint64)
    assert (nd.registers(x) == np.maximum(nd.registers(x[:900]), nd.registers(x[900:]))).all()


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}
