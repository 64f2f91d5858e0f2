"""Comment normalisation, tokens, vocabulary and encoding against plain-Python versions."""

from collections import Counter

import pyarrow as pa
import regex

from ferrule.functions.text import (fold_contractions, line_tokens, normalize_text, pad_sequence,
                                    squeeze_punctuation, token_line, tokenize)
from ferrule.operators import vocab as V
from pyspark.sql import functions as F

# made up for the test: odd comments with accents, digits, runs, emoji, junk and blanks
COMMENTS = [
    (1, "Héllo WORLD!!! sooo  goood 2024 and 12 123"),
    (2, None),
    (3, ""),
    (4, "   \n\t  "),
    (5, "don ' t stop... ¿qué? ü-bahn #&%#&% 😀😀😀"),
    (6, "aaa aaaa 1111 ٣٣٣ x-y_z"),
    (7, "@user   Thanks!!..  line\nbreak"),
    (8, "ÉÉÉ ééé ßßß"),
]

ASCII_PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def py_normalize(s):
    if s is None:
        return None
    s = "".join(ch for ch in s if ch not in ASCII_PUNCT)
    s = s.lower()
    s = regex.sub(r"([\p{L}\p{N}])\1{2,}", r"\1", s)
    return regex.sub(r"\p{Nd}+", "1", s)


def test_normalize_and_tokenize_match_python(spark):
    df = spark.createDataFrame(COMMENTS, "id long, c string")
    got = {r["id"]: (r["t"], r["tok"]) for r in df.select(
        "id", normalize_text(F.col("c")).alias("t"), tokenize(normalize_text(F.col("c"))).alias("tok")
    ).collect()}
    for i, c in COMMENTS:
        want = py_normalize(c)
        assert got[i][0] == want, (i, got[i][0], want)
        assert list(got[i][1]) == (want.split() if want else []), i


def test_contractions_and_punctuation_runs_alone(spark):
    df = spark.createDataFrame([("i ' m sure you ' re fine",), ("wait!!?? ok.. fine,,, go-",)], "c string")
    out = [r[0] for r in df.select(fold_contractions(F.col("c"))).collect()]
    assert out[0] == "im sure youre fine"
    runs = [r[0] for r in df.select(squeeze_punctuation(F.col("c"))).collect()]
    assert runs[1] == "wait! ok... fine, go-"


def test_token_line_round_trip(spark):
    rows = [(1, ["a", "b", "c"]), (2, []), (3, ["ünï", "x"])]
    df = spark.createDataFrame(rows, "id long, tokens array<string>")
    out = df.select("id", token_line(F.col("tokens")).alias("line")).select(
        "id", "line", line_tokens(F.col("line")).alias("back")
    ).collect()
    got = {r["id"]: (r["line"], list(r["back"])) for r in out}
    assert got[1] == ("a,b,c,", ["a", "b", "c"])
    assert got[2] == ("", [])
    assert got[3] == ("ünï,x,", ["ünï", "x"])


def test_pad_sequence(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([],), (list(range(50)),)], "ids array<int>")
    out = [list(r[0]) for r in df.select(pad_sequence(F.col("ids"), 5, 9)).collect()]
    assert out == [[1, 2, 3, 9, 9], [9, 9, 9, 9, 9], [0, 1, 2, 3, 4]]


def test_vocabulary_and_encoding_match_python(spark):
    # a = 4, b = 3, c = 2, d = 3 occurrences; ties broken by token
    docs = [(1, ["a", "b", "a", "c"]), (2, ["a", "b", "d"]), (3, ["d", "a", "b", "c", "d"]), (4, [])]
    df = spark.createDataFrame(docs, "comment_id long, tokens array<string>")
    vocab = V.build_vocabulary(df, "tokens", 3)
    got = {r["token"]: (r["token_id"], r["count"]) for r in vocab.collect()}
    counts = Counter(t for _, ts in docs for t in ts)
    kept = sorted((t for t, c in counts.items() if c >= 3), key=lambda t: (-counts[t], t))
    want = {t: (i, counts[t]) for i, t in enumerate(kept)}
    want["<PAD>"] = (len(kept), None)
    want["<UNK>"] = (len(kept) + 1, None)
    assert got == want
    enc = {r["comment_id"]: (list(r["token_ids"]), r["length"])
           for r in V.encode_tokens(df, vocab, "comment_id", 6).collect()}
    ids = {t: v[0] for t, v in want.items()}
    for cid, toks in docs:
        seq = [ids.get(t, ids["<UNK>"]) for t in toks][:6]
        assert enc[cid] == (seq + [ids["<PAD>"]] * (6 - len(seq)), len(seq))


def test_token_log_odds_match_python(spark):
    import math

    docs = [(1, ["a", "b", "a"], 1), (2, ["b", "c"], 0), (3, ["a", "zz"], 1), (4, [], 0), (5, ["c", "c", "b"], 0)]
    df = spark.createDataFrame([(i, t) for i, t, _ in docs], "comment_id long, tokens array<string>")
    labels = spark.createDataFrame([(i, y) for i, _, y in docs], "comment_id long, label int")
    vocab = V.build_vocabulary(df, "tokens", 2)
    enc = V.encode_tokens(df, vocab, "comment_id", 40)
    got = {r["token_id"]: r["log_odds"] for r in V.token_log_odds(enc, labels, vocab, "comment_id", 5.0).collect()}
    ids = {r["token"]: r["token_id"] for r in vocab.collect()}
    n = {}
    for _, toks, y in docs:
        for t in toks:
            tid = ids.get(t, ids["<UNK>"])
            n.setdefault(tid, [0, 0])[y] += 1
    t0 = sum(v[0] for v in n.values())
    t1 = sum(v[1] for v in n.values())
    v = len(ids) - 1
    for tid in [i for t, i in ids.items() if t != "<PAD>"]:
        c0, c1 = n.get(tid, [0, 0])
        want = math.log((c1 + 5) / (t1 + 5 * v)) - math.log((c0 + 5) / (t0 + 5 * v))
        assert abs(got[tid] - want) < 1e-12, tid
    assert ids["<PAD>"] not in got


def test_out_of_fold_log_odds_leave_out_own_fold(spark):
    import math

    docs = [(i, ["a", "b"] if i % 3 else ["a", "c", "c"], i % 2) for i in range(1, 41)]
    df = spark.createDataFrame([(i, t) for i, t, _ in docs], "comment_id long, tokens array<string>")
    labels = spark.createDataFrame([(i, y) for i, _, y in docs], "comment_id long, label int")
    vocab = V.build_vocabulary(df, "tokens", 1)
    enc = V.encode_tokens(df, vocab, "comment_id", 40)
    got = {(r["token_id"], r["fold"]): r["log_odds"]
           for r in V.token_log_odds_out_of_fold(enc, labels, vocab, "comment_id", 3, 5.0).collect()}
    folds = {r["comment_id"]: r["f"] for r in df.select(
        "comment_id", F.pmod(F.xxhash64(F.col("comment_id"), F.lit(0)), F.lit(3)).alias("f")).collect()}
    ids = {r["token"]: r["token_id"] for r in vocab.collect()}
    v = len(ids) - 1
    for f in range(3):
        n = {}
        for cid, toks, y in docs:
            if folds[cid] == f:
                continue
            for t in toks:
                n.setdefault(ids[t], [0, 0])[y] += 1
        t0 = sum(c[0] for c in n.values())
        t1 = sum(c[1] for c in n.values())
        for tid in [i for t, i in ids.items() if t != "<PAD>"]:
            c0, c1 = n.get(tid, [0, 0])
            want = math.log((c1 + 5) / (t1 + 5 * v)) - math.log((c0 + 5) / (t0 + 5 * v))
            assert abs(got[(tid, f)] - want) < 1e-12, (tid, f)


def test_mean_vectors_come_from_whole_arrow_batches(spark):
    table = spark.createDataFrame([(1, [3.0, 5.0]), (0, [1.0, 2.0]), (2, [9.0, 9.0])], "token_id int, vector array<float>")
    mean = V._mean_vector(table).func
    got = mean(pa.array([[0, 1, 2], [2, 2, 2], [1, 2, 2]], pa.list_(pa.int32())), pa.array([2, 0, 1], pa.int32()))
    assert got.to_pylist() == [[2.0, 3.5], None, [3.0, 5.0]]
