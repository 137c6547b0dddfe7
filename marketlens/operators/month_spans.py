"""Distinct buyers over any span of months, from a small table of when they came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.stored import stored


def buyer_returns(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(month, before, nb_buyers): how many bought in ``month``, by the last month ``before`` in which they had.

    ``before`` is null for a first purchase. The table has at most a row for
    every two months, and answers every span without the orders: a buyer is new to
    a span in the month whose ``before`` lies ahead of it.
    """
    buyers = customers.select("customer_id", "customer_unique_id")
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    bought = orders.join(buyers, "customer_id").select("customer_unique_id", month).distinct()
    before = F.lag("month").over(Window.partitionBy("customer_unique_id").orderBy("month"))
    return bought.withColumn("before", before).groupBy("month", "before").agg(F.count("*").alias("nb_buyers"))


def buyers_over_month_spans(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact number of distinct buyers for every pair of months with purchases: first_month, last_month, nb_buyers."""
    returns = stored(buyer_returns(orders, customers), "buyer-returns")
    months = returns.agg(F.sort_array(F.collect_set("month"))).first()[0]  # a calendar has few
    every = F.array(*map(F.lit, months)) if months else F.array().cast("array<date>")
    starts = F.filter(every, lambda m: (m <= F.col("month")) & (F.col("before").isNull() | (m > F.col("before"))))
    new = returns.select(F.explode(starts).alias("first_month"), F.col("month").alias("last_month"), "nb_buyers")
    spans = returns.select(F.col("month").alias("last_month")).distinct()
    spans = spans.select(F.explode(F.filter(every, lambda m: m <= F.col("last_month"))).alias("first_month"), "last_month", F.lit(0).cast("long").alias("nb_buyers"))
    added = new.unionByName(spans).groupBy("first_month", "last_month").agg(F.sum("nb_buyers").alias("new"))
    total = F.sum("new").over(Window.partitionBy("first_month").orderBy("last_month"))
    return added.select("first_month", "last_month", total.alias("nb_buyers"))
