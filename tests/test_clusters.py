"""Markers merged by distance: nothing is lost, levels nest, and cell borders part nothing."""

import math
import random

from marketlens.operators import clusters

SCHEMA = "map string, lat double, lng double"


def _pixels(lat: float, lng: float, zoom: int) -> tuple[float, float]:
    size = 256 * 2**zoom
    return (lng / 360 + 0.5) * size, (0.5 - math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) / (2 * math.pi)) * size


def test_levels_nest_and_keep_every_marker(spark):
    # Made-up markers around a few towns, some at the same place and some without a place.
    draw = random.Random(2)
    towns = [(draw.uniform(-30, 5), draw.uniform(-70, -35)) for _ in range(12)]
    rows = [(m, a + draw.gauss(0, 0.3), b + draw.gauss(0, 0.3)) for m in ("a", "b") for a, b in towns for _ in range(9)]
    markers = spark.createDataFrame([*rows, *rows[:5], ("a", None, 1.0), ("a", 1.0, None)], SCHEMA)
    found = clusters.merge_markers(markers, max_zoom=7).collect()
    by_name = {(r.map, r.zoom, r.cluster): r for r in found}
    assert len(by_name) == len(found)
    for zoom in range(8):
        level = [r for r in found if r.zoom == zoom]
        assert {m: sum(r.n_points for r in level if r.map == m) for m in "ab"} == {"a": 113, "b": 108}
    for r in found:
        inside = [s.n_points for s in found if (s.map, s.zoom, s.parent) == (r.map, r.zoom + 1, r.cluster)]
        assert r.zoom == 7 or sum(inside) == r.n_points
        assert (r.parent is None) == (r.zoom == 0)
    assert len([r for r in found if r.zoom == 0]) < len([r for r in found if r.zoom == 7])


def test_markers_a_metre_apart_merge_across_every_border(spark):
    rows = [("a", 0.0000001, 0.0), ("a", -0.0000089, -0.0000001), ("a", 0.0, 40.0)]
    found = clusters.merge_markers(spark.createDataFrame(rows, SCHEMA), max_zoom=5).collect()
    assert sorted((r.zoom, r.n_points) for r in found) == sorted([(z, n) for z in range(2, 6) for n in (1, 2)] + [(0, 3), (1, 3)])
    ((x, y), (u, v)) = _pixels(0, 0, 1), _pixels(0, 40, 1)
    assert math.hypot(x - u, y - v) < clusters.RADIUS
