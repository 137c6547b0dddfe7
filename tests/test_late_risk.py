"""Predicted lateness ranks real orders well and never looks at what came later."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.late_risk import UNKNOWN, late_delivery_risk
from marketlens.plans import delivery, inputs

CUTOFF = dt.datetime(2018, 7, 1)


def test_late_orders_rank_above_punctual_ones(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    scored = delivery.late_delivery_risk(spark, root, CUTOFF)
    orders = inputs.orders(spark, root)
    assert scored.count() == orders.where(F.col("order_purchase_timestamp") >= F.lit(CUTOFF)).count()
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    rows = scored.join(orders, "order_id").where("order_delivered_customer_date is not null").select("p_late", late.alias("late")).toPandas()
    ranks = rows["p_late"].rank()
    n = rows["late"].sum()
    area = (ranks[rows["late"]].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    assert area >= 0.7
    assert rows["p_late"].mean() == pytest.approx(rows["late"].mean(), abs=0.05)


def test_only_what_is_known_at_purchase_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    orders = inputs.orders(spark, root)
    later = F.col("order_purchase_timestamp") >= F.lit(CUTOFF)
    changed = orders.withColumns({
        "order_status": F.when(later, "canceled").otherwise(F.col("order_status")),
        "order_delivered_customer_date": F.when(~later, F.col("order_delivered_customer_date")),
    })
    others = inputs.customers(spark, root), inputs.items(spark, root), inputs.sellers(spark, root)
    found, again = ({r.order_id: r.p_late for r in late_delivery_risk(o, *others, CUTOFF).collect()} for o in (orders, changed))
    assert found.keys() == again.keys() and all(p == pytest.approx(again[o], abs=1e-6) for o, p in found.items())
    first = late_delivery_risk(orders, *others, dt.datetime(2000, 1, 1))
    assert {r.p_late for r in first.collect()} == {UNKNOWN}
