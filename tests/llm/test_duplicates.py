"""Exact and near copies against comparing every pair."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from marketlens.llm import similar
from marketlens.llm.copies import copy_groups, drop_copies
from marketlens.llm.similar import drop_near_copies, similar_documents

SCHEMA = "doc_id long, text string, `a b` string"


def _documents() -> list[tuple[int | None, str | None, str]]:
    """Made-up texts: families of near copies, shared passages, copies, short, empty and null texts."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = draw.choices(words, k=30)
    texts: list[str | None] = []
    for family in range(12):
        base = draw.choices(words, k=draw.choice([8, 40, 120, 300]))
        for _ in range(draw.choice([1, 4, 9])):
            near = [draw.choice(words) if draw.random() < 0.012 else w for w in base]
            texts.append(" ".join(near + passage * (family % 2)))
    texts += [texts[0].upper(), texts[0], "one two", "One\ttwo ", "one two three", "", " ", None, None, "é " * 50, "x" * 50_000]
    rows: list[tuple[int | None, str | None, str]] = [(k * 7 % 101, t, "r") for k, t in enumerate(texts)]
    return rows + [(None, texts[0], "r"), rows[3], rows[3]]


def _expected(rows) -> list[tuple]:
    sets = []
    for _, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if None in (rows[a][0], rows[b][0]) or not sets[a] or 100 * len(sets[a] & sets[b]) < 80 * len(sets[a] | sets[b]):
            continue
        links[a], links[b] = links[a] + 1, links[b] + 1
        group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g] if r[0] is not None else None, n) for r, s, g, n in zip(rows, sets, group, links)]


@pytest.mark.parametrize("ngrams, listed", [(4_000_000, 20_000), (300, 2)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, ngrams, listed):
    monkeypatch.setattr(similar, "GROUP_NGRAMS", ngrams)
    monkeypatch.setattr(similar, "LISTED_SETS", listed)
    rows = _documents()
    found = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _expected(rows)))


def test_group_links_derived_from_similar_sets():
    draw = np.random.default_rng(3)
    base = draw.choice(5000, 200, replace=False).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[draw.random(200) > 0.08], draw.integers(0, 5000, 9).astype(np.uint64)])) for _ in range(60)]
    _, links = similar.linked_in_group(sets, np.ones(60, np.int64), np.zeros(60, np.int64))
    share = [[len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in sets] for a in sets]
    assert links.tolist() == [sum(x >= 0.8 for x in row) - 1 for row in share]


def test_near_copies_leave_one_of_each_group(spark):
    rows = [r for r in _documents() if r[0] is not None]
    left = drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "a b"]
    assert {r[0] for r in left.collect()} == {e[2] for e in _expected(rows)}


def test_exact_copies(spark):
    rows = _documents()
    by_text: dict[str, list[int | None]] = {}
    for doc_id, text, _ in rows:
        by_text.setdefault(text or "", []).append(doc_id)
    expected = []
    for doc_id, text, _ in rows:
        ids = by_text[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        expected.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(str, map(tuple, copy_groups(documents).collect()))) == sorted(map(str, expected))
    left = drop_copies(documents).collect()
    assert sorted((r.text or "") for r in left) == sorted(by_text)
    assert {r.text or "": r.doc_id for r in left} == {t: max((i for i in ids if i is not None), default=None) for t, ids in by_text.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (similar_documents(none), copy_groups(none), drop_copies(none), drop_near_copies(none)):
        assert result.collect() == []
