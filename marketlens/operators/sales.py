"""What is sold: subtotals for drilling down, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.products import MONEY

MONTH = ["year", "month"]
STATE = ["customer_state"]
CATEGORY = ["product_category_name"]
FIGURES = ("nb_orders", "nb_items", "items_value", "freight_value")


def _subtotals(sales: DataFrame, always: list[str]) -> DataFrame:
    """Sums of ``sales`` by month and state, by either and by neither, and always by ``always``."""
    sets = [by + always for by in (MONTH + STATE, MONTH, STATE, [])]
    return sales.groupingSets(sets, *MONTH, *STATE, *always).agg(
        (F.grouping("month") == 0).alias("by_month"),
        (F.grouping("customer_state") == 0).alias("by_state"),
        F.lit(bool(always)).alias("by_category"),
        *(F.sum(f).alias(f) for f in FIGURES),
    )


def sales_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, items and their value by month, buyer state and category, with all subtotals.

    ``by_month``, ``by_state`` and ``by_category`` tell by what a row is split;
    the other dimensions are NULL there.  Items whose order, buyer or product
    is unknown form a NULL group of their own.

    An order has one month and one state but may have several categories.  So
    items are summed per order and category, and per order; both then add up
    to every subtotal without counting distinct orders again, and the subtotals
    are made from the few rows per month, state and category.
    """
    bought = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        "customer_state",
    )
    per_category = (
        items.join(products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("order_id", "product_category_name")
        .agg(
            F.count("*").alias("nb_items"),
            F.sum(F.col("price").cast(MONEY)).alias("items_value"),
            F.sum(F.col("freight_value").cast(MONEY)).alias("freight_value"),
        )
    )
    per_order = per_category.groupBy("order_id").agg(*(F.sum(f).alias(f) for f in FIGURES[1:]))

    def summed(sales: DataFrame, by: list[str]) -> DataFrame:
        return sales.join(bought, "order_id", "left").groupBy(by).agg(
            F.count("*").alias("nb_orders"), *(F.sum(f).alias(f) for f in FIGURES[1:])
        )

    split = _subtotals(summed(per_category, MONTH + STATE + CATEGORY), CATEGORY)
    whole = _subtotals(summed(per_order, MONTH + STATE), [])
    return split.unionByName(whole, allowMissingColumns=True).select(
        "by_month", "by_state", "by_category", *MONTH, *STATE, *CATEGORY, "nb_orders", "nb_items",
        F.col("items_value").cast("double"), F.col("freight_value").cast("double"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how far beyond chance they do.

    ``share_a`` and ``share_b`` are the parts of either product's orders that
    have both; a ``lift`` of 1 is what chance would give.  Further units of a
    product in an order change nothing.
    """
    baskets = items.select("order_id", "product_id").distinct()
    n_baskets = items.agg(F.count_distinct("order_id")).scalar()
    of_product = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    first = baskets.select("order_id", F.col("product_id").alias("product_a"))
    second = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("nb_orders"))
        .join(of_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(of_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
    )
    together, n_a, n_b = F.col("nb_orders"), F.col("n_a"), F.col("n_b")
    return pairs.select(
        "product_a", "product_b", "nb_orders",
        (together / n_a).alias("share_a"), (together / n_b).alias("share_b"),
        (together * n_baskets / (n_a.cast("double") * n_b)).alias("lift"),
    )
