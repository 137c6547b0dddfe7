"""Nearest sellers against comparing all of them, all over the globe."""

import math
import random

import pytest

from marketlens.operators.nearest import nearest_sellers

POINTS = "zip_code_prefix_id int, geolocation_lat double, geolocation_lng double"


def _km(a, b):
    (p, x), (q, y) = ((math.radians(v) for v in c) for c in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _search(spark, places, sellers, buyers, k=5):
    found = nearest_sellers(
        spark.createDataFrame([(z,) for z in buyers], "zip_code_prefix_id int"), spark.createDataFrame(sellers, "seller_id string, zip_code_prefix_id int"),
        spark.createDataFrame([(z, *p) for z, p in places.items()], POINTS), k,
    )
    return {(r.zipcode, r.rank): (r.seller_id, r.distance_km) for r in found.collect()}


def test_equals_comparing_all(spark):
    # Made-up places: towns of many zips, lone ones, both poles and both sides of the date line.
    draw = random.Random(4)
    towns = [(draw.uniform(-80, 80), draw.uniform(-170, 170), 0.05) for _ in range(6)] + [(0, 0, 60), (89.9, 0, 0.05), (-89.9, 10, 0.05)]
    spots = [(a + draw.uniform(-s, s), b + draw.uniform(-s, s)) for a, b, s in towns for _ in range(20)]
    spots += [(10 + draw.random(), side * (180 - draw.random())) for side in (-1, 1) for _ in range(10)]
    places = dict(enumerate(spots))
    sellers = [(f"s{draw.randrange(10**9)}", z) for z in places for _ in range(draw.choice([0, 0, 1, 8]))]
    found = _search(spark, places, sellers, list(places) * 2)
    assert len(found) == 5 * len(places)
    for z, here in places.items():
        best = sorted((_km(here, places[s]), name) for name, s in sellers)[:5]
        assert [found[z, r][1] for r in range(1, 6)] == pytest.approx([d for d, _ in best], abs=1e-6)
        assert [found[z, r][0] for r in range(1, 6)] == [name for _, name in best]


def test_few_sellers_and_places_off_the_globe(spark):
    places = {1: (0.0, 0.0), 2: (-5.0, 170.0), 3: (91.0, 0.0), 4: (None, 3.0)}
    found = _search(spark, places, [("b", 1), ("a", 1), ("x", 3), ("y", 4), ("z", 9)], [1, 2, 3, 4, 9])
    assert {key: name for key, (name, _) in found.items()} == {(1, 1): "a", (1, 2): "b", (2, 1): "a", (2, 2): "b"}
    assert found[1, 1][1] == 0
