"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from ferrule.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, words string, n string"


def made_rows(seed):
    """Invented texts whose words often follow each other, with odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["New York", "new york city", "the", "of the", "Straße", "漢字", "a", "İ", "co-op"])
    text = lambda: "".join(word() + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))
    rows = [(i, text(), rng.choice(["en", "en", "de", None, "und"])) for i in range(80)]
    rows += [(90, None, "en"), (91, "", "fr"), (92, " ..! ", "de"), (93, rows[0][1], rows[0][2]), (94, "the end " * 30_000, "en"), rows[1], (None, "the end", None)]
    return [(*row, "clash", "clash") for row in rows]


def expected(rows, least, percent, most):
    count, total, out = Counter(), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    able = {x: a for x, a in count.items() if len(x) > 2 and a >= least}
    gone = {(x[0], *part) for x, a in able.items() if len(x) == 4 for part in (x[1:3], x[2:]) if 100 * a >= percent * able[(x[0], *part)]}
    for lang in total:
        found = []
        for x, a in able.items():
            if x[0] == lang and x not in gone:
                cuts = [(count[x[: k + 1]], count[(lang, *x[k + 1 :])]) for k in range(1, len(x) - 1)]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(x[1:]).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(2))
def test_phrases_match_a_plain_count(spark, monkeypatch, seed):
    if seed:
        monkeypatch.setattr(co, "BLOCK_BYTES", 2000)
        monkeypatch.setattr(co, "BUCKET_BYTES", 5000)
    rows = made_rows(seed)
    got = co.collocations(spark.createDataFrame(rows, SCHEMA), least=5, most=20).collect()
    want = expected(rows, 5, 50, 20)
    assert len(want) > 40 and sorted(map(tuple, got)) == want


def test_phrases_with_equal_fingerprints_are_counted_apart(spark, monkeypatch):
    honest = co.ta.span_hashes
    monkeypatch.setattr(co.ta, "span_hashes", lambda *x: honest(*x) % co.np.uint64(3))
    block = co._Block(co.pa.table({"text": ["a b a b a", "b a", None], "salt": [1, 1, 2]}), 2)
    found = co._Block.phrases(block, co.pa.table({"lang": ["en", "en", "de"], "salt": [1, 1, 2]}), co.np.arange(len(block.prints)))
    assert Counter({(r["lang"], r["phrase"]): r["n"] for r in found.to_pylist()}) == {("en", "a"): 4, ("en", "b"): 3, ("en", "a b"): 2, ("en", "b a"): 3}


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    a, l, r = 3_000_000_019, 3_000_000_037, 5_000_000_029
    made = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "", 0, l + r)], "lang string, phrase string, words int, n long")
    monkeypatch.setattr(co, "frequent_phrases", lambda *x: made)
    assert co.collocations(None).first()["score"] == 1_000_000 * a * a // (l * r)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
