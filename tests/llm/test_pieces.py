"""Piece ids against the SentencePiece library and exact round trips."""

import os
import random
import tracemalloc

import numpy as np
import pytest
import sentencepiece

from ferrule.llm import pieces as p

TEXTS = ["Hello world", "  two  spaces\n\ttabs ", "", None, " ", "日本語 und Wörter 🙂", "a▁b ▁", "x" * 3000, "<s>not a token</s>", "É" * 40, "​\x00 end", "ab " * 900]


@pytest.fixture(scope="module")
def model():
    return p.model_file(os.environ["TOKENIZER_DIR"])


def test_decoding_gives_back_the_text(spark, model):
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens string")
    got = {r.doc_id: r for r in p.decode(p.encode(table, model), model).collect()}
    assert [got[i].decoded for i in range(len(TEXTS))] == TEXTS
    assert got[3].tokens is None and got[2].tokens == []


def test_words_get_the_most_likely_pieces(model):
    pieces = p.load(model)
    read = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    words = ["▁" * rng.randrange(2) + "".join(rng.choice("aeinrstlh") for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    names = {int(i): read.id_to_piece(int(i)) for i in pieces.ids}
    order = dict(zip(pieces.ids.tolist(), pieces.scores.tolist()))
    by_name = {names[i]: s for i, s in order.items()}

    def best(word):
        return 0.0 if not word else max(best(word[:-k]) + by_name.get(word[-k:], pieces.worst if k == 1 else -np.inf) for k in range(1, len(word) + 1))

    for word, ids in zip(words, p.encode_words(pieces, words)):
        assert "".join(names[i] for i in ids) == word
        assert sum(order[i] for i in ids) == pytest.approx(best(word), abs=1e-4)


def test_empty_table(spark, model):
    assert p.encode(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_many_words_are_encoded_in_little_memory(model):
    pieces, rng = p.load(model), random.Random(1)
    words = ["".join(rng.choices("aeinrstlh", k=12)) for _ in range(20_000)]
    tracemalloc.start()
    p.encode_words(pieces, words)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 30e6
