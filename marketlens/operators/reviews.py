"""Monthly review trend by the month the satisfaction survey was sent.

The fact rows with a score are orders times buyer rows times scored review
rows.  ``customer_id`` is the key of the buyer table, so with that guarantee
(the default) they are the scored reviews of known orders: one join on
``order_id`` and a map-side combined aggregate per month.  Without it,
buyers are reduced to a row count per ``customer_id`` and reviews per
(order, survey month) before one join per order and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_label, month_label_of
from marketlens.functions.numeric import safe_divide
from marketlens.operators.delivery import buyer_rows, delivery_days, delivery_status


def review_month_labels(reviews: DataFrame) -> DataFrame:
    """Per review row: the ``Jan-2018`` label of its survey-sent date."""
    label = month_label("review_creation_date").alias("label")
    return reviews.select("review_id", "order_id", label)


def scored_review_months(reviews: DataFrame) -> DataFrame:
    """Per (order, survey year, survey month): scored review rows and score sum."""
    return _scored_review_months(reviews)


def _scored_review_months(reviews: DataFrame) -> DataFrame:
    created = F.col("review_creation_date")
    return (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id", F.year(created).alias("year"), F.month(created).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_scored"), F.sum("review_score").alias("sum_score"))
    )


def _order_weights(orders: DataFrame, customers: DataFrame, with_status: bool) -> DataFrame:
    o = orders
    cols = ["order_id", "customer_id"]
    if with_status:
        o = delivery_status(delivery_days(orders))
        cols.append("status")
    o = o.select(*cols).join(buyer_rows(customers), "customer_id", "left")
    return o.select(
        *[c for c in cols if c != "customer_id"],
        F.coalesce(F.col("n_buyer_rows"), F.lit(1)).cast("long").alias("n_buyer"),
    )


def _monthly(orders, customers, reviews, with_status: bool,
             months: DataFrame | None = None, unique_buyers: bool = True) -> DataFrame:
    keys = ["year", "month"] + (["status"] if with_status else [])
    if months is None and unique_buyers:
        # Each order has at most one buyer row (customer_id is the buyer
        # table's key), so the scored fact rows are the scored reviews of
        # known orders: one join on order_id, then a map-side combined
        # aggregate per month.
        o = delivery_status(delivery_days(orders)) if with_status else orders
        o = o.select("order_id", *(["status"] if with_status else []))
        created = F.col("review_creation_date")
        scored = reviews.where(F.col("review_score").isNotNull()).select(
            "order_id", "review_score",
            F.year(created).alias("year"), F.month(created).alias("month"),
        )
        how = "inner" if with_status else "left_semi"
        joined = scored.join(o, "order_id", how)
        return joined.groupBy(*keys).agg(
            F.avg("review_score").alias("avg_review"),
            F.count(F.lit(1)).cast("long").alias("nb_orders"),
        )
    if months is None:
        months = _scored_review_months(reviews)
    if unique_buyers:
        o = delivery_status(delivery_days(orders)) if with_status else orders
        weights = o.select("order_id", *(["status"] if with_status else []),
                           F.lit(1).cast("long").alias("n_buyer"))
    else:
        weights = _order_weights(orders, customers, with_status)
    joined = weights.join(
        months.select("order_id", "year", "month", "n_scored", "sum_score"), "order_id", "inner"
    )
    rows = F.col("n_buyer") * F.col("n_scored")
    return joined.groupBy(*keys).agg(
        safe_divide(F.sum(F.col("n_buyer") * F.col("sum_score")), F.sum(rows)).alias("avg_review"),
        F.sum(rows).cast("long").alias("nb_orders"),
    )


def monthly_reviews(orders: DataFrame, customers: DataFrame, reviews: DataFrame | None,
                    months: DataFrame | None = None, unique_buyers: bool = True) -> DataFrame:
    """Mean score and scored fact rows per survey month; NULL dates form one row.

    ``months`` replaces ``reviews`` when the summary of
    :func:`scored_review_months` is already at hand (for example kept by a
    stream).
    """
    m = _monthly(orders, customers, reviews, with_status=False, months=months,
                 unique_buyers=unique_buyers)
    label = month_label_of("year", "month")
    return m.select(
        F.col("year").cast("int"), F.col("month").cast("int"), label.alias("date"),
        "avg_review", "nb_orders",
    )


def sort_by_month(monthly: DataFrame) -> DataFrame:
    """Calendar order, the NULL month last."""
    return monthly.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def monthly_review_trend(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """:func:`monthly_reviews` with ``seq``, its 1-based calendar position.

    The months form a small frame (one row per month), so the global
    window that numbers them runs on a single, bounded partition.
    """
    m = monthly_reviews(orders, customers, reviews)
    w = Window.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    return m.select(F.row_number().over(w).cast("int").alias("seq"), *m.columns)


def monthly_reviews_by_delivery_status(orders, customers, reviews) -> DataFrame:
    """The monthly trend split by late, on-time and unclassified deliveries."""
    m = _monthly(orders, customers, reviews, with_status=True)
    return m.select(F.col("year").cast("int"), F.col("month").cast("int"),
                    "status", "avg_review", "nb_orders")


def review_answer_delay(reviews: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How long buyers take to answer the survey, per survey month and score.

    Over review rows with both a survey-sent date and an answer time
    (repeats kept): ``nb_reviews``, ``avg_answer_days`` (mean calendar days
    from sending to answering) and ``pct_over_30_days`` (share answered more
    than ``late_after_days`` days after sending, in percent, rounded
    half-even to two decimals).  One map-side combined aggregation.
    """
    from marketlens.functions.dates import days_between
    from marketlens.functions.numeric import round2

    answered = reviews.where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    ).select(
        F.year("review_creation_date").alias("year"),
        F.month("review_creation_date").alias("month"),
        "review_score",
        days_between("review_creation_date", "review_answer_timestamp").alias("days"),
    )
    per_group = answered.groupBy("year", "month", "review_score").agg(
        F.count(F.lit(1)).alias("nb_reviews"),
        F.avg("days").alias("avg_answer_days"),
        F.count(F.when(F.col("days") > late_after_days, 1)).alias("n_late"),
    )
    return per_group.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "review_score",
        F.col("nb_reviews").cast("long"), "avg_answer_days",
        round2(safe_divide(F.col("n_late"), F.col("nb_reviews")) * F.lit(100.0))
        .alias("pct_over_30_days"),
    )
