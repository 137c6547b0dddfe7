"""Vector codes and codebooks against comparing every part with every entry."""

from __future__ import annotations

import math
from itertools import batched

import numpy as np
import pytest

from marketlens.llm import vector_codes as v

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def _vectors(n: int, scale: float, seed: int = 2) -> list[tuple]:
    """Made-up vectors in clusters, with copies, ties and rows that have no code."""
    draw = np.random.default_rng(seed)
    centers = draw.normal(0, scale, (9, 32))
    rows = [(int(k), [float(x) for x in centers[k % 9] + draw.normal(0, scale / 4, 32)], int(k % 3) if k % 7 else None, "r") for k in draw.permutation(n)]
    rows += [(n + k, rows[k % 5][1], None, "r") for k in range(40)]
    bad = [None, [], [None] * 32, [0.0] * 31 + [math.nan], [math.inf] * 32]
    return [(-1 - k, x, 1, "r") for k, x in enumerate(bad)] + rows


def _expected(rows, entries: int, rounds: int):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    parts = {r[0]: list(batched([math.floor(256 * float(np.float32(x))) for x in r[1]], len(r[1]) // 16)) for r in kept}
    books = [[parts[r[0]][p] for r in kept[:entries]] for p in range(16)]

    def assign() -> dict[int, list[tuple[int, int]]]:
        return {i: [min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p])) for p, x in enumerate(ps)] for i, ps in parts.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(16):
            for k in range(len(books[p])):
                own = [parts[i][p] for i, f in found.items() if f[p][1] == k]
                if own:
                    books[p][k] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in assign().items()}
    labels = {r[0]: r[2] for r in kept}
    sums: dict[int | None, int] = {}
    for i, (_, error) in codes.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    return {(i, *c, sums[labels[i]]) for i, c in codes.items()}, books


@pytest.mark.parametrize("n, entries, rounds, scale", [(400, 64, 2, 0.3), (300, 16, 5, 0.01), (5, 64, 2, 40.0)])
def test_codes_equal_comparing_all(spark, n, entries, rounds, scale):
    rows = _vectors(n, scale)
    codes, books = v.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), entries, rounds)
    found = v.with_label_errors(codes).select("vec_id", "code", "error", "label_error").collect()
    expected, expected_books = _expected(rows, entries, rounds)
    assert books.tolist() == [[list(e) for e in book] for book in expected_books]
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_bounds_spare_most_comparisons():
    """After a small move of the entries, only parts near a border are compared again."""
    draw = np.random.default_rng(0)
    parts, codebook = draw.integers(-200, 200, (2_000, 4)), draw.integers(-200, 200, (64, 4))
    near = v.nearest(parts, codebook, 8)
    moved = codebook + draw.integers(-2, 3, codebook.shape)
    after, depth = v.settle(parts, moved, near, np.sqrt(v.squared(moved, codebook)), 4)
    assert (after.entry[:, 0] == v.squared(parts[:, None], moved[None]).argmin(axis=1)).all()
    assert 1 < depth <= 8 and after.entry.shape[1] == 4


def test_no_vectors(spark):
    codes, _ = v.vector_codes(spark.createDataFrame([(1, None, 1, "r")], SCHEMA))
    assert v.with_label_errors(codes).collect() == []


def test_vectors_of_other_lengths_are_refused(spark):
    rows = [(1, [0.5] * 32, 1, "r"), (2, [0.5] * 16, 1, "r")]
    with pytest.raises(Exception, match="32 components"):
        v.vector_codes(spark.createDataFrame(rows, SCHEMA))
