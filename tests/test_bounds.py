"""Bounds of the scorecard against a bootstrap that draws every single order."""

import datetime as dt

import numpy as np
import pytest

from marketlens.operators.bounds import delivery_scorecard_bounds
from marketlens.operators.delivery import SCORECARD_COLUMNS

ORDERS = """order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz,
    order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"""
REVIEWS = "order_id string, review_score int"


def test_bounds_equal_those_of_drawing_each_order(spark):
    # Made-up orders: a third late, with up to three reviews each, worse ones for the late.
    draw = np.random.default_rng(5)
    n, start = 400, dt.datetime(2018, 3, 1, 12)
    late, carrier, nb_reviews = draw.random(n) < 0.33, draw.integers(1, 9, n), draw.integers(0, 4, n)
    carrier += 2 * late
    scores = [draw.integers(1, 4 if late[i] else 6, nb_reviews[i]).tolist() for i in range(n)]
    day = dt.timedelta(days=1)
    orders = [(str(i), str(i), start, start + int(carrier[i]) * day, start + (25 if late[i] else 15) * day, start + 20 * day) for i in range(n)]
    reviews = [(str(i), s) for i in range(n) for s in scores[i]]
    found = {r.figure: r for r in delivery_scorecard_bounds(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(reviews, REVIEWS)).collect()}

    def figures(times: np.ndarray) -> np.ndarray:
        rows = times * np.maximum(nb_reviews, 1)
        total = np.array([sum(s) for s in scores])
        (nb_l, rev_l, day_l), (nb_o, rev_o, day_o) = (
            (rows[of].sum(), (times * total)[of].sum() / (times * nb_reviews)[of].sum(), (rows * carrier)[of].sum() / rows[of].sum()) for of in (late, ~late)
        )
        return np.array([nb_l, nb_o, 100 * nb_l / (nb_l + nb_o), rev_l, rev_o, day_l, day_o, 100 * rev_l / rev_o - 100, 100 * day_l / day_o - 100])

    value = figures(np.ones(n, int))
    low, high = np.quantile([figures(draw.poisson(1, n)) for _ in range(8_000)], [0.025, 0.975], axis=0)
    for k, name in enumerate(SCORECARD_COLUMNS):
        assert found[name].value == pytest.approx(value[k])
        assert found[name].low == pytest.approx(low[k], abs=0.1 * (high[k] - low[k]))
        assert found[name].high == pytest.approx(high[k], abs=0.1 * (high[k] - low[k]))


def test_same_rows_again_and_no_orders(spark):
    start = dt.datetime(2018, 3, 1)
    orders = spark.createDataFrame([(str(i), "c", start, None, start, start) for i in range(30)], ORDERS)
    reviews = spark.createDataFrame([("1", 5)], REVIEWS)
    once, again = (sorted(delivery_scorecard_bounds(orders.repartition(k), reviews).collect()) for k in (1, 5))
    assert once == again
    none = delivery_scorecard_bounds(orders.limit(0), reviews).collect()
    assert sorted((r.figure, r.value, r.low, r.high) for r in none if r.value is not None) == [("nb_late", 0, 0, 0), ("nb_on_time", 0, 0, 0)]
    assert len(none) == len(SCORECARD_COLUMNS)
