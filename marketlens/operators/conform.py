"""Bring raw tables to the shared join convention.

Every zip column becomes ``zip_code_prefix_id`` so that buyers, sellers and
geolocation points join on one name, and the geolocation city is folded to
ASCII so that ``são paulo`` and ``sao paulo`` are one city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import ascii_fold
from marketlens.schemas import ZIP_COLUMNS, ZIP_KEY


def conform_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename ``table``'s zip column to the shared key; nothing else changes."""
    zip_col = ZIP_COLUMNS.get(table)
    if zip_col is None or zip_col not in df.columns:
        return df
    return df.withColumnRenamed(zip_col, ZIP_KEY)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is set (a score, a latitude, a message)."""
    return df.where(F.col(column).isNotNull())


def conform_customers(customers: DataFrame) -> DataFrame:
    """Buyer rows with ``customer_zip_code_prefix`` renamed; values unchanged."""
    return conform_columns(customers, "order_customers")


def conform_sellers(sellers: DataFrame) -> DataFrame:
    """Seller rows with ``seller_zip_code_prefix`` renamed; city text as typed."""
    return conform_columns(sellers, "sellers")


def conform_geolocation(geolocation: DataFrame) -> DataFrame:
    """Geolocation points with the zip renamed and the city folded to ASCII."""
    geo = conform_columns(geolocation, "geolocation")
    return geo.withColumn("geolocation_city", ascii_fold("geolocation_city"))


def fold_city_names(geolocation: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw geolocation city and its ASCII folding.

    The distinct names are found first (a partial aggregate per task), so the
    Python folding runs once per name rather than once per point.
    """
    names = (
        geolocation.select(F.col("geolocation_city").alias("raw_city"))
        .where(F.col("raw_city").isNotNull())
        .distinct()
    )
    return names.withColumn("folded_city", ascii_fold("raw_city"))
