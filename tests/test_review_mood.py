"""Reviews judged by their text, never by their own score."""

import pytest

from marketlens.operators.review_mood import review_text_mismatch

SCHEMA = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string"


def test_own_score_plays_no_part(spark):
    # Made-up reviews with two moods; the first one's score contradicts its text.
    moods = [(5, "Chegou rápido, produto ótimo"), (1, "Péssimo, veio quebrado")]
    rows = [(f"r{i}", "o", moods[i % 2][0], None, f"{moods[i % 2][1]} {i % 7}") for i in range(60)]
    odd = [("short", "o", 5, "", ""), ("untold", "o", 1, "ótimo", None)]

    def judged(score: int, text: str) -> dict:
        first = ("r0", "o", score, None, text)
        table = spark.createDataFrame([first, first, *rows[1:], *odd], SCHEMA)
        found = review_text_mismatch(table).collect()
        assert sorted(r.review_id for r in found) == sorted([r[0] for r in rows] + ["short"])
        return {r.review_id: r.p_satisfied for r in found}

    wrong, right = judged(1, rows[0][4]), judged(5, rows[0][4].upper())
    assert wrong["r0"] == pytest.approx(right["r0"], abs=1e-6) and wrong["r0"] > 0.7
    assert all((right[f"r{i}"] > 0.5) == (i % 2 == 0) for i in range(60)) and 0 <= right["short"] <= 1
