"""Seeded previews: exact size, rows of the table, stable choice, key order."""

from collections import Counter

import pytest

from marketlens.operators.sampling import keyless_preview, table_preview


@pytest.fixture(scope="module")
def points(spark):
    # Made up for the test: repeated rows and NULLs in a keyless table.
    rows = [(i % 7, float(i % 5), None if i % 11 == 0 else "c") for i in range(300)]
    return spark.createDataFrame(rows, "zip int, lat double, city string")


def test_keyless_preview_draws_without_replacement(points):
    out = keyless_preview(points, n=100, seed=42)
    got = [tuple(r)[1:] for r in out.collect()]
    assert len(got) == 100
    table = Counter(tuple(r) for r in points.collect())
    assert all(c <= table[row] for row, c in Counter(got).items())
    assert [r.seq for r in out.orderBy("seq").collect()] == list(range(1, 101))


def test_preview_is_stable_and_seeded(points):
    a = [tuple(r) for r in keyless_preview(points, 50, seed=1).collect()]
    b = [tuple(r) for r in keyless_preview(points.repartition(7), 50, seed=1).collect()]
    c = [tuple(r) for r in keyless_preview(points, 50, seed=2).collect()]
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_short_table_is_returned_whole(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "k string, v int")
    out = table_preview(df, ["k"], n=100)
    assert [(r.seq, r.k) for r in out.orderBy("seq").collect()] == [(1, "a"), (2, "b"), (3, "c")]
