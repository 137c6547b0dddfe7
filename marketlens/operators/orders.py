"""Where orders stand, and all that belongs to one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.delivery import delivery_days, delivery_status

STATUSES = ("created", "approved", "processing", "invoiced", "shipped", "delivered", "unavailable", "canceled")


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders in each status, and the median time to approval.

    ``nb_other`` counts statuses beyond ``STATUSES``.  ``median_approval_hours``
    is exact, over the month's approved orders of any status.  Waits are first
    counted per month and second, so that no task holds all of a month's orders.
    """
    seconds = (F.col("order_approved_at") - F.col("order_purchase_timestamp")).cast("interval second").cast("long")
    waits = orders.groupBy(
        F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month"), seconds.alias("seconds")
    ).agg(
        F.count("*").alias("n"),
        *(F.count_if(F.col("order_status") == s).alias(s) for s in STATUSES),
    )
    known = sum((F.sum(s) for s in STATUSES[1:]), F.sum(STATUSES[0]))
    return waits.groupBy("year", "month").agg(
        F.sum("n").alias("nb_orders"),
        *(F.sum(s).alias(f"nb_{s}") for s in STATUSES),
        (F.sum("n") - known).alias("nb_other"),
        (F.percentile("seconds", 0.5, F.col("n")) / 3600).alias("median_approval_hours"),
    )


def cents(amount: str) -> Column:
    """An amount of money in whole cents, the nearest ones."""
    return F.round(F.col(amount) * 100).cast("long")


def order_ledger(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its buyer, delivery, items, payments and reviews.

    Items, payments and reviews are summed up per order before they meet the
    orders, so that none of them multiplies another, and those of unknown
    orders are left out.  Money is in cents; ``balance_cents`` is what was paid
    beyond the items and their freight.  A review that was sent again counts
    once.
    """
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    sold = items.groupBy("order_id").agg(
        F.count("*").alias("nb_items"),
        F.count_distinct("seller_id").alias("nb_sellers"),
        F.sum(cents("price")).alias("items_cents"),
        F.sum(cents("freight_value")).alias("freight_cents"),
    )
    paid = payments.groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid_cents"))
    reviewed = (
        reviews.groupBy("order_id", "review_id").agg(F.max("review_score").alias("score"))
        .groupBy("order_id").agg(F.count("review_id").alias("nb_reviews"), F.avg("score").alias("avg_review"))
    )
    joined = (
        delivery_status(delivery_days(orders)).join(buyers, "customer_id", "left")
        .join(sold, "order_id", "left").join(paid, "order_id", "left").join(reviewed, "order_id", "left")
        .fillna(0, ["nb_items", "nb_sellers", "items_cents", "freight_cents", "paid_cents", "nb_reviews"])
    )
    return joined.select(
        "order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_state",
        F.col("status").alias("delivery"), "nb_items", "nb_sellers", "items_cents", "freight_cents", "paid_cents",
        (F.col("paid_cents") - F.col("items_cents") - F.col("freight_cents")).alias("balance_cents"),
        "nb_reviews", "avg_review",
    )
