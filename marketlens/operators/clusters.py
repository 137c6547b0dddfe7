"""Map markers merged by distance, at every zoom level.

On screen, markers closer than RADIUS pixels become one. From the closest zoom level
to the farthest, each level merges the clusters of the level before, so that every
cluster lies whole in one of the next level. Clusters look for neighbours in their own
square of the map and the eight around it, so a border between squares parts nothing.

The largest cluster of a neighbourhood takes in those within the radius. Clusters of
one level keep about a radius apart, so that a square of the next one has only a few,
however many markers there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.stored import stored

MAX_ZOOM = 18

#: Pixels between markers that merge, and pixels of the whole map at zoom 0.
RADIUS = 80.0
MAP_PIXELS = 256.0

#: How often a level looks for largest clusters among those not taken in yet.
PASSES = 2

_ID = ["map", "cluster"]


def _position(lat: Column, lng: Column) -> tuple[Column, Column]:
    """Place on the square map, from 0 to 1 in both directions."""
    sine = F.greatest(F.least(F.sin(F.radians(lat)), F.lit(0.9999)), F.lit(-0.9999))
    return lng / 360 + 0.5, F.lit(0.5) - F.log((1 + sine) / (1 - sine)) / F.lit(4 * 3.141592653589793)


def _larger_neighbours(clusters: DataFrame, radius: float) -> DataFrame:
    """(map, cluster, size, near) for every cluster ``near`` within ``radius`` that has more markers.

    Of equally large ones, the one with the greater name counts as larger.
    """
    x, y = _position(F.col("sum_lat") / F.col("n_points"), F.col("sum_lng") / F.col("n_points"))
    placed = clusters.select(*_ID, "n_points", x.alias("x"), y.alias("y"))
    cells = placed.withColumns({"cell_x": F.floor(F.col("x") / radius), "cell_y": F.floor(F.col("y") / radius)})
    around = [F.struct((F.col("cell_x") + i).alias("cell_x"), (F.col("cell_y") + j).alias("cell_y")) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    others = cells.select("map", F.col("cluster").alias("near"), F.col("n_points").alias("size"), F.col("x").alias("near_x"), F.col("y").alias("near_y"), F.explode(F.array(*around)).alias("cell"))
    others = others.select("map", "near", "size", "near_x", "near_y", "cell.*")
    close = F.hypot(F.col("x") - F.col("near_x"), F.col("y") - F.col("near_y")) <= radius
    larger = F.struct("size", "near") > F.struct(F.col("n_points").alias("size"), F.col("cluster").alias("near"))
    return cells.join(others, ["map", "cell_x", "cell_y"]).where(close & larger).select(*_ID, "size", "near")


def _taken_in(pairs: DataFrame) -> DataFrame:
    """(map, cluster, into): each cluster with the largest neighbour that has no larger one itself."""
    smaller = pairs.select("map", F.col("cluster").alias("near")).distinct()
    peaks = pairs.join(smaller, ["map", "near"], "left_anti")
    return peaks.groupBy(*_ID).agg(F.max(F.struct("size", "near")).alias("peak")).select(*_ID, F.col("peak.near").alias("into"))


def _merged(clusters: DataFrame, radius: float) -> DataFrame:
    """(map, cluster, into) of the clusters that others within ``radius`` take in."""
    pairs, taken = stored(_larger_neighbours(clusters, radius), "close-markers"), []
    if pairs.isEmpty():
        return pairs.select(*_ID, F.col("near").alias("into"))
    for _ in range(PASSES):
        taken.append(_taken_in(pairs))
        gone = taken[-1].select(*_ID)
        pairs = pairs.join(gone, _ID, "left_anti").join(gone.withColumnRenamed("cluster", "near"), ["map", "near"], "left_anti")
    return reduce(DataFrame.unionByName, taken)


def merge_markers(markers: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Clusters of ``markers`` (map, lat, lng) at every zoom level from 0 to ``max_zoom``.

    Columns: map, zoom, cluster (the coordinates of the marker that it grew from),
    parent (its cluster at the next lower zoom level, null at level 0), n_points and
    the markers' mean lat and lng. Each map has its own clusters. Markers without
    both coordinates are left out, and those at the same place are one cluster
    from the start.
    """
    located = markers.where("lat IS NOT NULL AND lng IS NOT NULL").withColumn("cluster", F.concat_ws(" ", "lat", "lng"))
    sums = [F.sum(c).alias(c) for c in ("n_points", "sum_lat", "sum_lng")]
    each = located.select(*_ID, F.lit(1).cast("long").alias("n_points"), F.col("lat").alias("sum_lat"), F.col("lng").alias("sum_lng"))
    below, levels = stored(each.groupBy(*_ID).agg(*sums), "markers"), []
    for zoom in range(max_zoom, -1, -1):
        radius = RADIUS / (MAP_PIXELS * 2**zoom)
        into = F.coalesce("into", "cluster")
        joined = stored(below.join(_merged(below, radius), _ID, "left").withColumn("into", into), "merged-markers")
        if levels:
            levels[-1] = joined.select("*", F.lit(zoom + 1).alias("zoom"))
        below = joined.groupBy("map", F.col("into").alias("cluster")).agg(*sums)
        levels.append(below.withColumns({"into": F.lit(None).cast("string"), "zoom": F.lit(0)}))
    found = reduce(DataFrame.unionByName, levels)
    mean = [(F.col(f"sum_{c}") / F.col("n_points")).alias(c) for c in ("lat", "lng")]
    return found.select("map", "zoom", "cluster", F.col("into").alias("parent"), "n_points", *mean)
