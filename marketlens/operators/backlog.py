"""Orders under way and overdue at the end of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CHANGES = ["nb_purchased", "nb_delivered", "overdue_change"]


def daily_backlog(orders: DataFrame) -> DataFrame:
    """For every day from the first purchase to the last: day, nb_purchased, nb_delivered, nb_open, nb_overdue.

    An order is open from its purchase to the day before its delivery, and overdue for
    those of these days on which its promised date has come. Orders that never arrive
    (canceled or unavailable), delivered ones without a date and those delivered before
    their purchase are left out.

    Each order is turned into changes on up to four days; they are added up per day, and
    the running totals work on one row a day.
    """
    bought, arrived, promised = (
        F.to_date(c) for c in ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    lost = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    undated = F.coalesce(F.col("order_status") == "delivered", F.lit(False)) & arrived.isNull()
    kept = orders.where(~lost & ~undated & bought.isNotNull() & F.coalesce(arrived >= bought, F.lit(True)))
    due = F.when(promised.isNotNull(), F.greatest(promised, bought))
    missed = due.isNotNull() & F.coalesce(arrived > due, F.lit(True))

    def change(day, **by):
        return F.struct(day.alias("day"), *(F.lit(by.get(c, 0)).alias(c) for c in _CHANGES))

    changes = F.array(
        change(bought, nb_purchased=1), change(arrived, nb_delivered=1),
        change(F.when(missed, due), overdue_change=1), change(F.when(missed, arrived), overdue_change=-1),
    )
    by_day = kept.select(F.explode(changes).alias("c")).select("c.*").where("day IS NOT NULL").groupBy("day").agg(*(F.sum(c).alias(c) for c in _CHANGES))
    span = kept.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(by_day, "day", "left").na.fill(0)
    so_far = Window.orderBy("day")
    return days.select(
        "day", "nb_purchased", "nb_delivered",
        F.sum(F.col("nb_purchased") - F.col("nb_delivered")).over(so_far).alias("nb_open"),
        F.sum("overdue_change").over(so_far).alias("nb_overdue"),
    )
