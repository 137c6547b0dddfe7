"""The waiting curve against a table worked out by hand."""

import datetime as dt

import pytest

from marketlens.operators.waiting import delivery_waiting_curve


def test_orders_under_way_keep_counting(spark):
    # Made-up orders, all bought on 1 May and judged on 8 May: two still under way, one bought later.
    may = [dt.datetime(2018, 5, d, 12) for d in range(1, 12)]
    rows = [("c1", "delivered", may[0], may[2]), ("c2", "delivered", may[0], may[2]), ("c3", "shipped", may[0], None), ("c4", "delivered", may[0], may[9]),
            ("c5", "shipped", may[5], None), ("c6", "delivered", may[0], may[5]), ("c7", "canceled", may[0], None), ("c8", "delivered", may[0], None)]
    orders = spark.createDataFrame(rows, "customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    buyers = spark.createDataFrame([(r[0], "SP") for r in rows], "customer_id string, customer_state string")
    found = delivery_waiting_curve(orders, buyers, dt.date(2018, 5, 8)).orderBy("day").collect()
    # Day 2: c5 is known up to its day 1 only. Day 5: c3, c4 and c6 are left.
    assert [tuple(r)[:4] for r in found] == [("SP", 2, 5, 2), ("SP", 5, 3, 1)]
    assert [r.share_waiting for r in found] == pytest.approx([3 / 5, 3 / 5 * 2 / 3])
