"""Load the tables a job needs, conformed to the shared join convention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.conform import conform_columns, conform_customers, conform_sellers
from marketlens.sources.tables import read_raw


def orders(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "market_orders")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return conform_customers(read_raw(spark, root, "order_customers"))


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "order_reviews")


def sellers(spark: SparkSession, root: str) -> DataFrame:
    return conform_sellers(read_raw(spark, root, "sellers"))


def geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation with the zip renamed; the city is left raw.

    Operators fold the city after reducing the points, so the Python
    folding runs on few rows; see :mod:`marketlens.operators.geo`.
    """
    return conform_columns(read_raw(spark, root, "geolocation"), "geolocation")


def items(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "order_items")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "products")


def category_names(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "category_names")


def facts_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders, conformed buyers and reviews: the inputs of every fact figure."""
    return orders(spark, root), customers(spark, root), reviews(spark, root)


def from_catalog(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The tables :func:`marketlens.sources.catalog.ingest_tables` loaded into
    ``database``, by name.

    They are already conformed (zip key renamed, geolocation city folded)
    and bucketed on their join keys, so the operators can take them as they
    are and join orders, reviews, items and payments without a shuffle.
    """
    from marketlens.schemas import CORE_TABLES, EXTRA_TABLES
    from marketlens.sources.catalog import qualified, table_exists

    present = (t for t in CORE_TABLES + EXTRA_TABLES if table_exists(spark, t, database))
    return {t: spark.table(qualified(t, database)) for t in present}
