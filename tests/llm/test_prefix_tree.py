"""The tree of conversation beginnings against building it in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from marketlens.llm import list_ranking, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def _turns() -> list[tuple]:
    """Made-up chat turns: shared beginnings, one long conversation, repeated rows and nulls."""
    draw = random.Random(4)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["hi there", "hi  there ", "", None]), "r") for c in range(40) for t in range(draw.randint(1, 5))]
    rows += [(50, t, "user", f"turn {t}", "r") for t in range(300)] + [(51, t, "user", f"turn {t}", "r") for t in range(290)]
    return [*rows, *rows[:3], (52, None, "user", "first", "r"), (52, 0, "user", "second", "r"), (None, 0, "user", "left out", "r")]


def _expected(rows, conversations: list[int]) -> list[tuple]:
    said: dict[int, list] = {c: [] for c in conversations}
    for c, t, role, text, _ in rows:
        if c is not None:
            role, text = role or "", text or ""
            digest = hashlib.sha256(f"{len(role)}:{role}:{text}".encode()).digest()[:16]
            said[c].append((t is not None, t or 0, digest, (role, text)))
    paths = {c: tuple(turn[-1] for turn in sorted(turns, key=lambda x: x[:3])) for c, turns in said.items()}
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    result = []
    children: dict[tuple, list] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    sums: dict[tuple, tuple[int, int]] = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[c] for c in children.get(node, [])]
        sums[node] = sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if paths[c] == node)
        parent = min(members[node[:-1]]) if node else None
        result.append((min(members[node]), len(node), parent, len(members[node]), len(below), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return result


@pytest.mark.parametrize("short, joined", [(1 << 17, 50_000), (150, 2)])
def test_tree_equals_plain_python(spark, monkeypatch, short, joined):
    monkeypatch.setattr(prefix_tree, "JOINED_IDS", joined)
    monkeypatch.setattr(prefix_tree, "running_totals", lambda items, values: list_ranking.running_totals(items, values, short))
    rows = _turns()
    conversations = [*range(40), 50, 51, 52, 60, 61]
    given = spark.createDataFrame([(c,) for c in [*conversations, 60, None]], "conv_id long")
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), given)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, _expected(rows, conversations)))


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_tree(none).collect() == []
    (root,) = prefix_tree.prefix_tree(none, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())


def test_totals_along_a_list(spark):
    order = np.random.default_rng(1).permutation(500)
    names = [int(k).to_bytes(4, "big") for k in order]
    items = spark.createDataFrame(list(zip(names, [*names[1:], None], range(500))), "item binary, next binary, value long")
    found = {bytes(r.item): r.value for r in list_ranking.running_totals(items, ["value"], 40).collect()}
    assert [found[n] for n in names] == [k * (k - 1) // 2 for k in range(500)]
