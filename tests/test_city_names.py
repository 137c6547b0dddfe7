"""Misspelt names against comparing every pair."""

import itertools

from pyspark.sql import functions as F

from marketlens.operators.city_names import known_cities, match_city_names, normal_name


def _within_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_equals_comparing_every_pair(spark):
    # Made-up names: all texts of up to four of two letters, known by two states in part.
    names = ["".join(t) for n in range(5) for t in itertools.product("ab", repeat=n)]
    known = {"X": set(names[::3]), "Y": {"abab", "a"}}
    typed = [(s, t) for s in "XYZ" for t in names]
    table = spark.createDataFrame([(s, c) for s, cs in known.items() for c in cs], "state string, city string")
    found = match_city_names(spark.createDataFrame([*typed, *typed[:9], ("X", None), (None, "a")], "state string, typed string"), table)
    expected = {(None, "a"): (None, 0, None)}
    for s, t in typed:
        near = [c for c in known.get(s, ()) if _within_one_edit(t, c)]
        near = [t] if t in near else near
        expected[s, t] = (None if not near else int(t not in near), len(near), near[0] if len(near) == 1 else None)
    rows = found.collect()
    assert {(r.state, r.typed): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_normal_names(spark):
    raw = ["São  Paulo ", "\tsao\r\npaulo", "SAO PAULO", "日本", None]
    points = spark.createDataFrame([("SP", c) for c in raw], "geolocation_state string, geolocation_city string")
    assert sorted(r.city for r in known_cities(points).collect()) == ["", "sao paulo"]
    assert points.select(normal_name(F.col("geolocation_city"))).first()[0] == "sao paulo"
