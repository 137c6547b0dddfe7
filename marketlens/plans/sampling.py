"""Preview jobs: a fixed-size seeded sample of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import sampling as s
from marketlens.sources.tables import read_raw


def table_preview(spark: SparkSession, root: str, table: str = "market_orders",
                  keys: tuple[str, ...] = ("order_id",), n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` seeded random rows of ``table``, numbered in key order."""
    return s.table_preview(read_raw(spark, root, table), list(keys), n, seed)


def geolocation_preview(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` seeded random geolocation points, numbered in column order."""
    return s.keyless_preview(read_raw(spark, root, "geolocation"), n, seed)
