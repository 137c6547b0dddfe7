"""Delivery and fact-row jobs over a folder of marketplace exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import backlog, bounds, joins, late_risk, seller_record, waiting
from marketlens.operators import delivery as d
from marketlens.plans import inputs


def delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The nine-figure late versus on-time delivery panel (one row)."""
    return d.delivery_scorecard(*inputs.facts_inputs(spark, root))


def delivery_scorecard_by_year(spark: SparkSession, root: str) -> DataFrame:
    return d.delivery_scorecard_by_year(*inputs.facts_inputs(spark, root))


def delivery_scorecard_by_state(spark: SparkSession, root: str) -> DataFrame:
    return d.delivery_scorecard_by_state(*inputs.facts_inputs(spark, root))


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    return d.delivery_counts(*inputs.facts_inputs(spark, root))


def late_percent(spark: SparkSession, root: str) -> DataFrame:
    return d.late_percent(*inputs.facts_inputs(spark, root))


def review_score_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    return d.review_score_by_delivery(*inputs.facts_inputs(spark, root))


def carrier_days_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    return d.carrier_days_by_delivery(*inputs.facts_inputs(spark, root))


def monthly_late_share(spark: SparkSession, root: str) -> DataFrame:
    return d.monthly_late_share(*inputs.facts_inputs(spark, root))


def approx_delivery_day_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return d.delivery_day_quantiles(*inputs.facts_inputs(spark, root))


def order_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    return d.order_delivery_days(inputs.orders(spark, root))


def order_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    return d.order_delivery_status(inputs.orders(spark, root))


def orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    return joins.orders_with_customers(inputs.orders(spark, root), inputs.customers(spark, root))


def orders_with_reviews(spark: SparkSession, root: str) -> DataFrame:
    return joins.orders_with_reviews(inputs.orders(spark, root), inputs.reviews(spark, root))


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    return joins.order_facts(*inputs.facts_inputs(spark, root))


def seller_delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return d.seller_delivery_scorecard(
        inputs.items(spark, root), inputs.orders(spark, root), inputs.reviews(spark, root)
    )


def category_delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Late share and mean review of the orders of each product category."""
    return d.category_delivery_scorecard(
        inputs.items(spark, root), inputs.products(spark, root),
        inputs.category_names(spark, root), inputs.orders(spark, root),
        inputs.reviews(spark, root),
    )


def delivery_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Late share and delivery days per seller-state to buyer-state lane."""
    return d.delivery_lanes(
        inputs.items(spark, root), inputs.sellers(spark, root),
        inputs.orders(spark, root), inputs.customers(spark, root),
    )


def late_delivery_risk(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2018, 7, 1)) -> DataFrame:
    """How likely each order placed since ``cutoff`` is to arrive late."""
    return late_risk.late_delivery_risk(
        inputs.orders(spark, root), inputs.customers(spark, root), inputs.items(spark, root), inputs.sellers(spark, root), cutoff
    )


def delivery_waiting_curve(spark: SparkSession, root: str, as_of: dt.date = dt.date(2018, 10, 1)) -> DataFrame:
    """How long buyers of each state wait for delivery, counting the orders still under way on ``as_of``."""
    return waiting.delivery_waiting_curve(inputs.orders(spark, root), inputs.customers(spark, root), as_of)


def delivery_scorecard_bounds(spark: SparkSession, root: str) -> DataFrame:
    """How far chance alone could move each figure of the delivery scorecard."""
    return bounds.delivery_scorecard_bounds(inputs.orders(spark, root), inputs.reviews(spark, root))


def daily_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Orders under way and overdue at the end of every day."""
    return backlog.daily_backlog(inputs.orders(spark, root))


def seller_record_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's earlier orders, deliveries and reviews as known at every purchase."""
    return seller_record.seller_record_at_purchase(inputs.items(spark, root), inputs.orders(spark, root), inputs.reviews(spark, root))
