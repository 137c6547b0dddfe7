"""Customer and review-trend jobs over a folder of marketplace exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers as c
from marketlens.operators import month_spans
from marketlens.operators import reviews as r
from marketlens.plans import inputs


def customers_per_year(spark: SparkSession, root: str) -> DataFrame:
    return c.customers_per_year(inputs.orders(spark, root), inputs.customers(spark, root))


def customer_count_panel(spark: SparkSession, root: str) -> DataFrame:
    return c.customer_count_panel(inputs.orders(spark, root), inputs.customers(spark, root))


def approx_customers_per_year(spark: SparkSession, root: str) -> DataFrame:
    return c.approx_customers_per_year(inputs.orders(spark, root), inputs.customers(spark, root))


def customer_count_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    return c.customer_count_by_state_year(inputs.orders(spark, root), inputs.customers(spark, root))


def customer_addresses(spark: SparkSession, root: str) -> DataFrame:
    return c.customer_addresses(inputs.customers(spark, root))


def monthly_reviews(spark: SparkSession, root: str) -> DataFrame:
    return r.monthly_reviews(*inputs.facts_inputs(spark, root))


def monthly_review_trend(spark: SparkSession, root: str) -> DataFrame:
    return r.monthly_review_trend(*inputs.facts_inputs(spark, root))


def monthly_reviews_by_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    return r.monthly_reviews_by_delivery_status(*inputs.facts_inputs(spark, root))


def review_month_labels(spark: SparkSession, root: str) -> DataFrame:
    return r.review_month_labels(inputs.reviews(spark, root))


def review_answer_delay(spark: SparkSession, root: str) -> DataFrame:
    """Days from survey sent to answer, per survey month and review score."""
    return r.review_answer_delay(inputs.reviews(spark, root))


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers come back in the months after their first purchase."""
    return c.buyer_cohort_retention(inputs.orders(spark, root), inputs.customers(spark, root))


def buyers_over_month_spans(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers over every span of months, which monthly counts can't be added up to give."""
    return month_spans.buyers_over_month_spans(inputs.orders(spark, root), inputs.customers(spark, root))
