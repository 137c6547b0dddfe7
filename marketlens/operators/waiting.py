"""How long buyers wait for delivery, with the orders that are still under way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import days_between


def delivery_waiting_curve(orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each buyer state's orders still waiting after every day, by the Kaplan-Meier estimate.

    An average over delivered orders leaves out those that take longest. Here an
    order counts as waiting up to its delivery or, if that isn't known on
    ``as_of``, up to the day before. Orders that will never arrive (canceled or
    unavailable) and delivered ones without a date are left out.

    One row per state and day after purchase with a delivery: nb_waiting (orders
    that reached the day undelivered), nb_delivered (of those, on that day) and
    share_waiting. Orders become one count per state and day before anything is
    added up, so the running figures work on a few thousand rows.
    """
    today = F.lit(as_of)
    bought, arrived = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    lost = F.col("order_status").isin("canceled", "unavailable") | ((F.col("order_status") == "delivered") & arrived.isNull())
    known = F.coalesce(arrived < today, F.lit(False))
    last = F.when(known, days_between(bought, arrived)).otherwise(days_between(bought, today) - 1)
    waits = orders.where((bought < today) & ~lost).select("customer_id", last.alias("day"), known.cast("int").alias("known")).where("day >= 0")

    states = customers.select("customer_id", "customer_state")
    by_day = waits.join(states, "customer_id", "left").groupBy("customer_state", "day").agg(F.count("*").alias("n"), F.sum("known").alias("nb_delivered"))
    onward = Window.partitionBy("customer_state").orderBy(F.desc("day"))
    so_far = Window.partitionBy("customer_state").orderBy("day")
    counted = by_day.withColumn("nb_waiting", F.sum("n").over(onward)).where("nb_delivered > 0")
    return counted.select(
        "customer_state", F.col("day").cast("int").alias("day"), "nb_waiting", "nb_delivered",
        F.product(1 - F.col("nb_delivered") / F.col("nb_waiting")).over(so_far).alias("share_waiting"),
    )
