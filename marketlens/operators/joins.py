"""Row-level joins of orders with their buyers and reviews.

Every join is a left equi-join on one ``<item>_id`` key: the left table's
rows are never dropped, and the right table contributes its columns without
a second copy of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_on_id(left: DataFrame, right: DataFrame, item: str) -> DataFrame:
    """Left join on ``<item>_id``: left columns, then right columns minus the key.

    Spark leads the output with the join key; the select restores the left
    table's column order.
    """
    key = f"{item}_id"
    right_cols = [c for c in right.columns if c != key]
    joined = left.join(right, on=key, how="left")
    return joined.select(*left.columns, *right_cols)


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its buyer's person id and address (NULL without a buyer row)."""
    return join_on_id(orders, customers, "customer")


def orders_with_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each order once per matching review row, or once with NULL review columns."""
    return join_on_id(orders, reviews, "order")


def order_facts(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order, buyer and review in one row: the fact rows behind the figures.

    An order with k review rows appears k times (repeated review rows
    included), an order without reviews once; reviews of unknown orders are
    absent.  ``customers`` is the conformed buyer table.
    """
    return join_on_id(orders_with_customers(orders, customers), reviews, "order")
