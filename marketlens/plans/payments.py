"""Payment, freight and order status jobs over a folder of marketplace exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import orders as o
from marketlens.operators import payments as p
from marketlens.operators import products as g
from marketlens.plans import inputs
from marketlens.sources.tables import read_raw


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, payments, value and value share per purchase month and payment type."""
    payments = read_raw(spark, root, "order_payments")
    return p.payment_mix_by_month(payments, inputs.orders(spark, root))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders in each status and the median hours to approval, per purchase month."""
    return o.order_status_funnel(inputs.orders(spark, root))


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Freight relative to the price of goods, and the share shipped free, per category."""
    return g.freight_share_by_category(inputs.items(spark, root), inputs.products(spark, root), inputs.category_names(spark, root))
