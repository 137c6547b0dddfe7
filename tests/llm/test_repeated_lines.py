"""Repeated lines against counting every line's documents in plain Python."""

from __future__ import annotations

import random

import pytest

from marketlens.llm import repeated_lines
from marketlens.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, lines string"


def _documents() -> list[tuple[int | None, str | None, str]]:
    """Made-up texts of shared and own lines, with blanks, other cases, short and very long lines."""
    draw = random.Random(3)
    shared = ["Läs mer om våra villkor och om hur vi använder kakor", "All rights reserved, " + "x" * 5_000, "é" * 40, "é" * 39, "short line", " \t" * 50]
    rows: list[tuple[int | None, str | None, str]] = []
    for k in range(60):
        lines = [draw.choice(shared) if draw.random() < 0.4 else f"line {draw.random()} of document {k}, seen only here" for _ in range(draw.randint(1, 8))]
        lines = [draw.choice([s, s.upper() if s.isascii() else s, f"\t{s} \r", s]) for s in lines]
        rows.append((draw.randrange(10**6), "\n".join(lines), "r"))
    return [*rows, (1, None, "r"), (2, "", "r"), (3, "\n\n", "r"), (4, shared[0], "r"), (None, f"{shared[0]}\nx", "r"), rows[5], rows[5]]


def _expected(rows, least: int = 5) -> list[tuple]:
    def key(line: str) -> str:
        bare = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if c.isascii() else c for c in bare)

    having: dict[str, list[int]] = {}
    for doc_id, text, _ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            having.setdefault(k, []).append(-1 if doc_id is None else doc_id)
    result = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [s for s in lines if len(key(s)) < 40 or len(having[key(s)]) < least or max(having[key(s)]) == own]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


@pytest.mark.parametrize("most_bits, gathered", [(1 << 29, 1 << 23), (1 << 20, 5)])
def test_repeated_lines_stay_in_one_document(spark, monkeypatch, most_bits, gathered):
    monkeypatch.setattr(repeated_lines, "MOST_BITS", most_bits)
    monkeypatch.setattr(repeated_lines, "GATHERED", gathered)
    rows = _documents()
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    expected = _expected(rows)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert sum(e[3] for e in expected) > 30


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "_suspected", lambda documents, least: repeated_lines.np.full(1 << 10, 255, repeated_lines.np.uint8))
    rows = _documents()
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _expected(rows)))


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
