"""The nearest sellers of every buyer area.

Places are points on a sphere of radius 1, in cubes of halving sides. A search in a cube
and the 26 around it finds everything within one side, so neither cube borders nor the
date line hide a neighbour. Each area first counts sellers, to learn how far it has to
look, and then meets only those in cubes of that size.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import haversine_km
from marketlens.schemas import ZIP_KEY

#: Cubes have a side of 2 / 2**level: the whole sphere to about 3 km. What a cube's
#: surroundings hold lies within 3.5 sides, and so within one side two levels lower.
LEVELS = range(2, 13, 2)


def valid_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates per zip of the points that lie on Earth."""
    points = geolocation.where(F.col("geolocation_lat").between(-90, 90) & F.col("geolocation_lng").between(-180, 180))
    return points.groupBy(ZIP_KEY).agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def _cube(level: Column, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """Name of the cube at ``level`` around lat and lng, or of one beside it."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    sides = F.pow(F.lit(2.0), level - 1)
    return F.struct(level.alias("level"), *((F.floor(a * sides) + s).alias(n) for a, s, n in zip(axes, shift, "xyz")))


def nearest_sellers(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, k: int = 5) -> DataFrame:
    """For every buyer zip, its ``k`` nearest sellers: zipcode, rank, seller_id, distance_km.

    Distances are great-circle ones between zip centroids. Equally near sellers rank by
    seller_id. Buyers and sellers without a centroid are left out; with fewer than ``k``
    sellers, every area lists them all.

    No more than the first ``k`` sellers of a zip can be among the nearest, so a zip with
    many of them is no burden, and both sides of the search have a few rows per zip at most.
    """
    centroids = valid_zip_centroids(geolocation)
    areas = customers.select(ZIP_KEY).distinct().join(centroids, ZIP_KEY)
    in_zip = Window.partitionBy(ZIP_KEY).orderBy("seller_id")
    firsts = sellers.select(ZIP_KEY, "seller_id").withColumn("place", F.row_number().over(in_zip)).where(F.col("place") <= k)
    shops = firsts.join(centroids, ZIP_KEY).select("seller_id", "lat", "lng")

    level = F.col("level")
    levels = F.explode(F.array(*map(F.lit, LEVELS))).alias("level")
    around = F.explode(F.array(*(_cube(level, s) for s in product((-1, 0, 1), repeat=3)))).alias("cube")
    enough = (
        shops.select("lat", "lng", levels).groupBy(_cube(level).alias("cube"), "level").agg(F.count("*").alias("n"), F.first("lat").alias("lat"), F.first("lng").alias("lng"))
        .select("n", around).groupBy("cube").agg(F.sum("n").alias("n")).where(F.col("n") >= k).select("cube")
    )
    reach = areas.select(ZIP_KEY, "lat", "lng", levels).withColumn("cube", _cube(level)).join(enough, "cube").groupBy(ZIP_KEY).agg((F.max("level") - 2).alias("level"))
    looking = areas.join(reach, ZIP_KEY, "left").withColumn("level", F.coalesce("level", F.lit(0))).withColumn("cube", _cube(level))

    searched = F.explode(F.array(*(F.lit(n - 2) for n in LEVELS))).alias("level")
    shown = shops.select("seller_id", "lat", "lng", searched).select("seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"), around)
    distance = haversine_km(F.col("lat"), F.col("lng"), F.col("seller_lat"), F.col("seller_lng"))
    met = looking.join(shown, "cube").select(F.col(ZIP_KEY).alias("zipcode"), "seller_id", distance.alias("distance_km"))
    rank = F.row_number().over(Window.partitionBy("zipcode").orderBy("distance_km", "seller_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("zipcode", "rank", "seller_id", "distance_km")
