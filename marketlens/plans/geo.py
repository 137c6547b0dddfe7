"""Geography jobs over a folder of marketplace exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import clusters, conform, nearest
from marketlens.operators import geo as g
from marketlens.operators import products as p
from marketlens.plans import inputs
from marketlens.sources.tables import read_raw


def conform_customers(spark: SparkSession, root: str) -> DataFrame:
    return inputs.customers(spark, root)


def conform_sellers(spark: SparkSession, root: str) -> DataFrame:
    return inputs.sellers(spark, root)


def conform_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_geolocation(read_raw(spark, root, "geolocation"))


def fold_city_names(spark: SparkSession, root: str) -> DataFrame:
    return conform.fold_city_names(read_raw(spark, root, "geolocation"))


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return g.zip_centroids(inputs.geolocation(spark, root))


def sellers_with_geo(spark: SparkSession, root: str) -> DataFrame:
    return g.sellers_with_geo(inputs.sellers(spark, root), inputs.geolocation(spark, root))


def customers_with_geo(spark: SparkSession, root: str) -> DataFrame:
    return g.customers_with_geo(inputs.customers(spark, root), inputs.geolocation(spark, root))


def seller_city_centroids(spark: SparkSession, root: str) -> DataFrame:
    return g.seller_city_centroids(inputs.sellers(spark, root), inputs.geolocation(spark, root))


def customer_zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return g.customer_zip_centroids(inputs.customers(spark, root), inputs.geolocation(spark, root))


def seller_map_markers(spark: SparkSession, root: str) -> DataFrame:
    return g.seller_map_markers(inputs.sellers(spark, root), inputs.geolocation(spark, root))


def customer_map_markers(spark: SparkSession, root: str) -> DataFrame:
    return g.customer_map_markers(inputs.customers(spark, root), inputs.geolocation(spark, root))


def seller_map_bounds(spark: SparkSession, root: str) -> DataFrame:
    return g.bounding_box(seller_city_centroids(spark, root))


def customer_map_bounds(spark: SparkSession, root: str) -> DataFrame:
    return g.bounding_box(customer_zip_centroids(spark, root))


def seller_marker_grid(spark: SparkSession, root: str, zoom: int = 5) -> DataFrame:
    return g.cluster_points(seller_city_centroids(spark, root), zoom)


def customer_marker_grid(spark: SparkSession, root: str, zoom: int = 5) -> DataFrame:
    return g.cluster_points(customer_zip_centroids(spark, root), zoom)


def marker_cluster_zoom_levels(spark: SparkSession, root: str, max_zoom: int = clusters.MAX_ZOOM) -> DataFrame:
    """Markers of both maps merged by distance at every zoom level, tagged ``map``: sellers or customers."""
    sellers, customers = seller_city_centroids(spark, root), customer_zip_centroids(spark, root)
    markers = sellers.select(F.lit("sellers").alias("map"), "lat", "lng").unionByName(customers.select(F.lit("customers").alias("map"), "lat", "lng"))
    return clusters.merge_markers(markers, max_zoom)


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    return g.seller_customer_distance(
        inputs.items(spark, root), inputs.orders(spark, root), inputs.customers(spark, root),
        inputs.sellers(spark, root), inputs.geolocation(spark, root),
    )


def nearest_sellers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest sellers of every buyer area, for short and cheap delivery."""
    return nearest.nearest_sellers(inputs.customers(spark, root), inputs.sellers(spark, root), inputs.geolocation(spark, root), k)


def products_with_english_category(spark: SparkSession, root: str) -> DataFrame:
    return p.products_with_english_category(
        inputs.products(spark, root), inputs.category_names(spark, root)
    )
