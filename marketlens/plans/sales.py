"""Sales jobs over a folder of marketplace exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import orders as o
from marketlens.operators import sales as s
from marketlens.plans import inputs
from marketlens.sources.catalog import save_table
from marketlens.sources.tables import read_raw


def order_ledger(spark: SparkSession, root: str, table: str = "order_ledger", database: str | None = None) -> DataFrame:
    """One flat row per order, saved as ``table``, the base for further analyses."""
    ledger = o.order_ledger(
        inputs.orders(spark, root), inputs.customers(spark, root), inputs.items(spark, root),
        read_raw(spark, root, "order_payments"), inputs.reviews(spark, root),
    )
    return save_table(ledger, table, database)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, buyer state and product category, with all subtotals."""
    return s.sales_cube(inputs.items(spark, root), inputs.orders(spark, root), inputs.customers(spark, root), inputs.products(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, and how far beyond chance they do."""
    return s.products_bought_together(inputs.items(spark, root))
