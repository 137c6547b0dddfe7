"""Sentence boundaries learned from made-up reviews with abbreviations, initials and numbers."""

import random
import time

import pytest

from marketlens.operators.sentences import learn_sentences, punkt_review_tokens, sentence_tokens
from marketlens.schemas import RAW_DDL


def _texts() -> list[str]:
    """Made up for the test: 'sr.' and 'av.' always have their full stop, other words seldom."""
    draw = random.Random(1)
    words = ["produto", "chegou", "rápido", "bom", "loja", "entrega", "caixa", "recebi", "ontem", "tudo"]
    plain = [" ".join(draw.choices(words, k=draw.randint(3, 9))) for _ in range(600)]
    texts = [f"{a.capitalize()}. {b.capitalize()}." for a, b in zip(plain[::2], plain[1::2])]
    texts += [f"Vim do Brasil {p}." for p in plain[:40]]
    return texts + [f"O sr. Silva {p} na av. Brasil. Muito {p}." for p in plain[:60]]


@pytest.fixture(scope="module")
def model(spark):
    learned = learn_sentences(spark.createDataFrame([(t,) for t in _texts()], "text string"))
    return type(learned)(*(table.persist() for table in learned))


def test_abbreviations_are_learned(model):
    assert {r.word for r in model.words.where("abbreviation").collect()} == {"sr", "av"}


@pytest.mark.parametrize("text, sentences", [
    ("O sr. Silva recebi a caixa. Bom!", [["O", "sr.", "Silva", "recebi", "a", "caixa", "."], ["Bom", "!"]]),
    ("Moro na av. Brasil, loja 2. bom", [["Moro", "na", "av.", "Brasil", ",", "loja", "2.", "bom"]]),
    ("Chegou?! sim (tudo.) Recebi... ontem", [["Chegou", "?", "!"], ["sim", "(", "tudo", ".", ")"], ["Recebi", "...", "ontem"]]),
    ("Falei com J. Silva", [["Falei", "com", "J.", "Silva"]]),
    ("a loja do sr.", [["a", "loja", "do", "sr", "."]]),
    ("", []),
    (None, []),
])
def test_sentences(spark, model, text, sentences):
    found = sentence_tokens(spark.createDataFrame([(1, text)], "id int, text string"), model, ["id"]).orderBy("pos").collect()
    assert [r.pos for r in found] == list(range(len(found)))
    assert [[r.word for r in found if r.sentence == k] for k in range(len(sentences))] == sentences
    assert len(found) == sum(map(len, sentences))


def test_repeated_reviews_repeat_their_tokens(spark):
    rows = [("r1", "o1", 5, None, "Bom. Muito bom", None, None)] * 2 + [("r2", "o1", 5, None, None, None, None)]
    found = punkt_review_tokens(spark.createDataFrame(rows, RAW_DDL["order_reviews"])).collect()
    assert sorted((r.sentence, r.pos, r.word) for r in found) == sorted([(0, 0, "Bom"), (0, 1, "."), (1, 2, "Muito"), (1, 3, "bom")] * 2)


def test_long_texts_take_time_in_proportion(spark):
    """Made up for the test: one review of 24,000 words, where searching the text again for every word takes minutes."""
    text = "Chegou ontem! Muito bom " * 6000
    rows = [("r1", "o1", 5, None, text, None, None)]
    began = time.monotonic()
    found = punkt_review_tokens(spark.createDataFrame(rows, RAW_DDL["order_reviews"])).selectExpr("count(*)", "max(pos)", "max(sentence)").first()
    assert tuple(found) == (30000, 29999, 6000)
    assert time.monotonic() - began < 60
