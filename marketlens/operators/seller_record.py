"""What was known about each seller at the moment of each purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_divide

COUNTS = ["nb_orders", "nb_delivered", "nb_late", "nb_reviews", "nb_scores", "score_sum"]


def seller_record_at_purchase(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order and seller, the seller's earlier orders as they stood when the order was placed.

    Columns: order_id, seller_id, nb_orders, nb_delivered, nb_late, nb_reviews, avg_review
    (null without reviews). Only what happened strictly before the purchase counts. Copies of
    a review count once.

    Purchases, deliveries and answers are events that add to a record. They are summed up
    per seller and day, so that running totals over days have few rows, and a second total
    runs within each day: no task gets all events of a large seller.
    """
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    late = F.to_date(arrived) > F.to_date("order_estimated_delivery_date")
    placed = orders.select("order_id", bought.alias("bought"), arrived.alias("arrived"), late.alias("late"))
    sold = items.select("order_id", "seller_id").join(placed, "order_id").dropDuplicates(["order_id", "seller_id"])
    answers = reviews.where("review_answer_timestamp IS NOT NULL").dropDuplicates(["order_id", "review_id"])
    answered = answers.groupBy("order_id", F.col("review_answer_timestamp").alias("answered")).agg(
        F.count("*").alias("n"), F.count("review_score").alias("scores"), F.sum("review_score").alias("total")
    )

    def event(rows: DataFrame, at: Column, order: Column | None = None, **adds: Column) -> DataFrame:
        counts = (F.coalesce(adds.get(c, F.lit(0)).cast("long"), F.lit(0)).alias(c) for c in COUNTS)
        order = F.lit(None) if order is None else order
        return rows.select("seller_id", at.alias("at"), order.cast("string").alias("order_id"), *counts)

    one = F.lit(1)
    events = (
        event(sold, F.col("bought"), F.col("order_id"), nb_orders=one)
        .unionByName(event(sold.where("arrived IS NOT NULL"), F.greatest("arrived", "bought"), nb_delivered=one, nb_late=F.col("late").cast("int")))
        .unionByName(event(sold.join(answered, "order_id"), F.greatest("answered", "bought"), nb_reviews=F.col("n"), nb_scores=F.col("scores"), score_sum=F.col("total")))
        .withColumn("day", F.to_date("at"))
    )
    days = events.groupBy("seller_id", "day").agg(*(F.sum(c).alias(c) for c in COUNTS))
    ahead = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("seller_id", "day", *(F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(f"{c}_before") for c in COUNTS))
    # Strictly earlier events of the day; timestamps have microseconds.
    earlier = "OVER (PARTITION BY seller_id, day ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    today = events.select("seller_id", "day", "order_id", *(F.expr(f"coalesce(sum({c}) {earlier}, 0)").alias(c) for c in COUNTS)).where("order_id IS NOT NULL")
    known = today.join(before, ["seller_id", "day"]).select("order_id", "seller_id", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in COUNTS))
    return known.select("order_id", "seller_id", *COUNTS[:4], safe_divide(F.col("score_sum"), F.col("nb_scores")).alias("avg_review"))
