"""Tokens and word counts against a plain Python tokenizer of the same pattern."""

from collections import Counter

import regex

from marketlens.functions.text import EXTRA_REMOVED_TOKENS, TOKEN_PATTERN, stop_words
from marketlens.operators import text as t
from marketlens.schemas import RAW_DDL

# Made up for the test: review messages with mixed case, punctuation runs,
# decomposed accents, emoji, CR/LF, non-breaking spaces and an empty text.
MESSAGES = [
    ("r1", 5, "Ótimo produto, ótimo preço!"),
    ("r2", 1, "Não recebi o produto... PÉSSIMO!!!"),
    ("r3", 3, "  entrega\r\nrápida 10,5 dias; nota 10 e 9   ok "),
    ("r4", 4, "Produto bom 👍 re-compraria, l'eau a.b.c ...."),
    ("r5", None, "sem nota mas com texto"),
    ("r6", 2, ""),
    ("r7", 2, None),
    ("r2", 1, "Não recebi o produto... PÉSSIMO!!!"),
]


def reviews(spark):
    rows = [(rid, "o" + rid, score, None, msg, None, None) for rid, score, msg in MESSAGES]
    return spark.createDataFrame(rows, RAW_DDL["order_reviews"])


def python_tokens(text, lowercase):
    if lowercase:
        text = text.lower()
    return regex.findall(TOKEN_PATTERN.replace(r"\x0B", "\x0b"), text)


def removed(spark):
    return set(stop_words()) | set(EXTRA_REMOVED_TOKENS)


def test_tokens_match_python_regex(spark):
    got = Counter((r.review_id, r.pos, r.word) for r in t.review_tokens(reviews(spark)).collect())
    want = Counter()
    for rid, _, msg in MESSAGES:
        if msg is not None:
            for i, w in enumerate(python_tokens(msg, True)):
                want[(rid, i, w)] += 1
    assert got == want


def test_raw_tokens_keep_case(spark):
    got = [r.word for r in t.review_tokens(reviews(spark), lowercase=False)
           .where("review_id = 'r1'").orderBy("pos").collect()]
    assert got == ["Ótimo", "produto", ",", "ótimo", "preço", "!"]


def test_example_split(spark):
    tokens = t.review_tokens(reviews(spark)).where("review_id = 'r2'")
    got = [r.word for r in tokens.select("pos", "word").distinct().orderBy("pos").collect()][:5]
    assert got == ["não", "recebi", "o", "produto", "..."]


def test_stop_list_contents(spark):
    words = stop_words()
    assert len(words) == 203
    assert "não" in words and "é" not in words


def test_clean_frequencies_sum_to_clean_tokens(spark):
    drop = removed(spark)
    want = Counter()
    for _, _, msg in MESSAGES:
        if msg is not None:
            want.update(w for w in python_tokens(msg, True) if w not in drop)
    got = {r.word: r.frequency for r in t.review_word_frequencies(reviews(spark)).collect()}
    assert got == dict(want)
    assert "0" not in drop and "9" not in drop and "9" in got


def test_top_words_by_score_ranks_within_score(spark):
    drop = removed(spark)
    per_score = {}
    for _, score, msg in MESSAGES:
        if msg is not None and score is not None:
            per_score.setdefault(score, Counter()).update(
                w for w in python_tokens(msg, True) if w not in drop)
    want = set()
    for score, counts in per_score.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(score, i + 1, w, f) for i, (w, f) in enumerate(ranked)}
    got = {tuple(r) for r in t.top_words_by_score(reviews(spark)).collect()}
    assert got == want


def test_word_cloud_weights(spark):
    rows = t.review_word_cloud(reviews(spark), k=3).collect()
    assert len(rows) == 3
    top = max(r.frequency for r in rows)
    assert all(r.weight == r.frequency / top for r in rows)


def test_review_texts_keep_empty_messages(spark):
    got = sorted(r.review_id for r in t.review_texts(reviews(spark)).collect())
    assert got == ["r1", "r2", "r2", "r3", "r4", "r5", "r6"]
