"""How orders are paid, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import round2, safe_divide

# Money is summed as decimals with cents, so totals do not depend on order.
MONEY = "decimal(18,2)"


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month and payment type: orders, payments, value and its share.

    Columns: ``year``, ``month``, ``payment_type``, ``nb_orders`` (orders
    with at least one payment of the type), ``nb_payments`` (payment rows),
    ``total_value`` (sum of ``payment_value``), ``value_share_pct`` (the
    type's share of the month's value, in percent, rounded half-even to two
    decimals; NULL when the month's value is 0) and ``avg_installments``
    (mean instalments over the payment rows).  Payments of orders missing
    from the order table are left out.

    Payments are first reduced per (order, type), a map-side combined
    aggregate, and then joined to the order's purchase month.  The share is
    computed over the month rows, which number months times payment types.
    """
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("payment_value").cast(MONEY)).alias("value"),
        F.sum("payment_installments").alias("installments"),
    )
    months = orders.select(
        "order_id",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
    )
    joined = per_order.join(months, "order_id", "inner")
    mix = joined.groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.sum("n_rows").alias("nb_payments"),
        F.sum("value").alias("total_value"),
        F.sum("installments").alias("installments"),
    )
    month_total = F.sum("total_value").over(Window.partitionBy("year", "month"))
    return mix.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "payment_type",
        F.col("nb_orders").cast("long"), F.col("nb_payments").cast("long"),
        F.col("total_value").cast("double").alias("total_value"),
        round2(safe_divide(F.col("total_value"), month_total) * F.lit(100.0))
        .alias("value_share_pct"),
        safe_divide(F.col("installments"), F.col("nb_payments")).alias("avg_installments"),
    )
