"""Delivery lateness and how it relates to review scores.

A fact row is an order, one of its buyer rows and one of its review rows
(orders with no buyer or no review count once).  A row is *late* when the
delivery falls on a later calendar day than the promised date, *on time*
otherwise, and unclassified when either date is missing; ``order_status`` is
not consulted.

The aggregated figures never build the fact rows.  Reviews are reduced to
counts and score sums per order; the reduction combines map-side and leaves
its output hash-partitioned on ``order_id``, so joining it to the orders adds
no shuffle, and an order holding a large share of the reviews collapses to
one row before the shuffle.  ``customer_id`` is the key of the buyer table,
so an order has at most one buyer row and the buyer join changes no count:
it is made only when a buyer column (the state) is needed.  Each order then
carries integer weights equal to the number of fact rows it stands for,
which gives the same counts and means as the row-level join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import days_between
from marketlens.functions.numeric import round2, safe_divide

LATE = "late"
ON_TIME = "on_time"

DAY_COLUMNS = ("day_delivered_carrier", "day_delivered_customer", "day_estimated_delivery")

SCORECARD_COLUMNS = (
    "nb_late", "nb_on_time", "pct_late",
    "avg_review_late", "avg_review_on_time",
    "avg_days_late", "avg_days_on_time",
    "review_change_pct", "days_change_pct",
)


def delivery_days(df: DataFrame) -> DataFrame:
    """Add calendar days from purchase to carrier handover, delivery and promise."""
    purchase = "order_purchase_timestamp"
    return df.withColumns({
        "day_delivered_carrier": days_between(purchase, "order_delivered_carrier_date"),
        "day_delivered_customer": days_between(purchase, "order_delivered_customer_date"),
        "day_estimated_delivery": days_between(purchase, "order_estimated_delivery_date"),
    })


def status_expr(estimated_days: Column, delivered_days: Column) -> Column:
    """``late``, ``on_time`` or NULL from the two day counts."""
    return (
        F.when(estimated_days < delivered_days, F.lit(LATE))
        .when(estimated_days >= delivered_days, F.lit(ON_TIME))
    )


def delivery_status(days: DataFrame) -> DataFrame:
    """Add ``status`` to a frame that has the day counts of :func:`delivery_days`."""
    return days.withColumn(
        "status", status_expr(F.col("day_estimated_delivery"), F.col("day_delivered_customer"))
    )


def order_delivery_days(orders: DataFrame) -> DataFrame:
    """Per order: the three day counts."""
    return delivery_days(orders).select("order_id", *DAY_COLUMNS)


def order_delivery_status(orders: DataFrame) -> DataFrame:
    """Per order: ``late``, ``on_time`` or NULL."""
    return delivery_status(delivery_days(orders)).select("order_id", "status")


# --- weighted facts -------------------------------------------------------

def buyer_rows(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of buyer rows per ``customer_id`` (and per ``by`` attributes)."""
    return customers.groupBy("customer_id", *by).agg(F.count(F.lit(1)).alias("n_buyer_rows"))


def review_summary(reviews: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Per order (and ``by`` expressions): review rows, scored rows, score sum."""
    return reviews.groupBy("order_id", *by).agg(
        F.count(F.lit(1)).alias("n_review_rows"),
        F.count("review_score").alias("n_scored"),
        F.sum("review_score").alias("sum_score"),
    )


def weighted_orders(
    orders: DataFrame,
    customers: DataFrame | None,
    reviews: DataFrame | None,
    buyer_by: Sequence[str] = (),
    summary: DataFrame | None = None,
    unique_buyers: bool = True,
) -> DataFrame:
    """One row per order (and buyer attribute combination) with fact weights.

    Columns: ``order_id``, ``order_purchase_timestamp``, ``status``,
    ``day_delivered_carrier``, ``day_delivered_customer``, the ``buyer_by``
    columns, and the weights ``fact_rows`` (fact rows the order stands
    for), ``scored_rows`` (those with a score) and ``score_sum``.
    ``summary`` replaces ``reviews`` when the per-order review summary of
    :func:`review_summary` is already at hand (for example kept by a stream).

    ``customer_id`` is the key of the buyer table, so each order has at most
    one buyer row and the buyer join cannot change any count: with
    ``unique_buyers`` it is made only to fetch ``buyer_by`` columns, and
    skipped when none are asked for.  Pass ``unique_buyers=False`` for a
    buyer table without that guarantee; orders are then weighted by their
    number of buyer rows.
    """
    o = delivery_status(delivery_days(orders)).select(
        "order_id", "customer_id", "order_purchase_timestamp", "status",
        "day_delivered_carrier", "day_delivered_customer",
    )
    # Reviews join first, on order_id: on tables bucketed by order_id that
    # join needs no shuffle, and only the buyer join below moves the orders.
    if summary is None:
        summary = review_summary(reviews)
    w = o.join(
        summary.select("order_id", "n_review_rows", "n_scored", "sum_score"), "order_id", "left"
    )
    if unique_buyers:
        if buyer_by:
            w = w.join(customers.select("customer_id", *buyer_by), "customer_id", "left")
        n_buyer = F.lit(1).cast("long")
    else:
        w = w.join(buyer_rows(customers, buyer_by), "customer_id", "left")
        n_buyer = F.coalesce(F.col("n_buyer_rows"), F.lit(1)).cast("long")
    return w.select(
        "order_id", "order_purchase_timestamp", "status",
        "day_delivered_carrier", "day_delivered_customer", *buyer_by,
        (n_buyer * F.greatest(F.coalesce(F.col("n_review_rows"), F.lit(0)), F.lit(1)))
        .alias("fact_rows"),
        (n_buyer * F.coalesce(F.col("n_scored"), F.lit(0))).alias("scored_rows"),
        (n_buyer * F.coalesce(F.col("sum_score"), F.lit(0))).alias("score_sum"),
    )


def _class_sum(status: str, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(F.col("status") == status, value)), F.lit(0)).cast("long")


def _carrier_weight() -> Column:
    return F.when(F.col("day_delivered_carrier").isNotNull(), F.col("fact_rows"))


def delivery_sums(weighted: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Per group: class row counts and the sums behind the class means."""
    carrier_sum = F.col("day_delivered_carrier").cast("long") * F.col("fact_rows")
    aggs = []
    for s in (LATE, ON_TIME):
        aggs += [
            _class_sum(s, F.col("fact_rows")).alias(f"nb_{s}"),
            _class_sum(s, F.col("scored_rows")).alias(f"scored_{s}"),
            _class_sum(s, F.col("score_sum")).alias(f"score_sum_{s}"),
            _class_sum(s, _carrier_weight()).alias(f"carrier_rows_{s}"),
            _class_sum(s, carrier_sum).alias(f"carrier_sum_{s}"),
        ]
    aggs.append(
        F.coalesce(F.sum(F.when(F.col("status").isNull(), F.col("fact_rows"))), F.lit(0))
        .cast("long").alias("nb_unclassified")
    )
    grouped = weighted.groupBy(*keys) if keys else weighted.groupBy()
    return grouped.agg(*aggs)


def pct_late_expr(nb_late: Column, nb_on_time: Column) -> Column:
    """round2 of the late share of classified rows in percent; NULL without any."""
    return round2(safe_divide(nb_late, nb_late + nb_on_time) * F.lit(100.0))


def change_pct_expr(late: Column, on_time: Column) -> Column:
    """round2(late / on_time * 100 - 100) of the already rounded class means."""
    return round2(safe_divide(late, on_time) * F.lit(100.0) - F.lit(100.0))


def scorecard_from_sums(sums: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The nine panel figures from :func:`delivery_sums`."""
    c = F.col
    rl = round2(safe_divide(c("score_sum_late"), c("scored_late")))
    ro = round2(safe_divide(c("score_sum_on_time"), c("scored_on_time")))
    dl = round2(safe_divide(c("carrier_sum_late"), c("carrier_rows_late")))
    do = round2(safe_divide(c("carrier_sum_on_time"), c("carrier_rows_on_time")))
    return sums.select(
        *keys,
        c("nb_late"), c("nb_on_time"),
        pct_late_expr(c("nb_late"), c("nb_on_time")).alias("pct_late"),
        rl.alias("avg_review_late"), ro.alias("avg_review_on_time"),
        dl.alias("avg_days_late"), do.alias("avg_days_on_time"),
        change_pct_expr(rl, ro).alias("review_change_pct"),
        change_pct_expr(dl, do).alias("days_change_pct"),
    )


def delivery_scorecard(orders: DataFrame, customers: DataFrame, reviews: DataFrame | None,
                       summary: DataFrame | None = None) -> DataFrame:
    """The nine-figure panel: late and on-time counts, late share, and the
    rounded mean review score and days to carrier handover of each class with
    their relative change.  One row; empty input gives counts 0, rest NULL.

    The day mean is the time to the *carrier*, not to the buyer, and an order
    with two reviews counts twice: the panel's figures are over fact rows.
    """
    w = weighted_orders(orders, customers, reviews, summary=summary)
    return scorecard_from_sums(delivery_sums(w))


def delivery_scorecard_by_year(orders, customers, reviews) -> DataFrame:
    """The panel per calendar year of purchase."""
    w = weighted_orders(orders, customers, reviews).withColumn(
        "year", F.year("order_purchase_timestamp")
    )
    return scorecard_from_sums(delivery_sums(w, ["year"]), ["year"])


def delivery_scorecard_by_state(orders, customers, reviews) -> DataFrame:
    """The panel per buyer state (exact text; orders without a buyer form the NULL group)."""
    w = weighted_orders(orders, customers, reviews, buyer_by=["customer_state"])
    return scorecard_from_sums(delivery_sums(w, ["customer_state"]), ["customer_state"])


def delivery_counts(orders, customers, reviews) -> DataFrame:
    """Late and on-time fact rows; unclassified rows are in neither."""
    return delivery_sums(weighted_orders(orders, customers, reviews)).select(
        "nb_late", "nb_on_time"
    )


def late_percent(orders, customers, reviews) -> DataFrame:
    """round2 of the late share of classified fact rows, in percent."""
    s = delivery_sums(weighted_orders(orders, customers, reviews))
    return s.select(pct_late_expr(F.col("nb_late"), F.col("nb_on_time")).alias("pct_late"))


def review_score_by_delivery(orders, customers, reviews) -> DataFrame:
    """Unrounded mean review score of late and of on-time fact rows."""
    s = delivery_sums(weighted_orders(orders, customers, reviews))
    return s.select(
        safe_divide(F.col("score_sum_late"), F.col("scored_late")).alias("avg_review_late"),
        safe_divide(F.col("score_sum_on_time"), F.col("scored_on_time"))
        .alias("avg_review_on_time"),
    )


def carrier_days_by_delivery(orders, customers, reviews) -> DataFrame:
    """Unrounded mean days to carrier handover of late and of on-time fact rows."""
    s = delivery_sums(weighted_orders(orders, customers, reviews))
    return s.select(
        safe_divide(F.col("carrier_sum_late"), F.col("carrier_rows_late")).alias("avg_days_late"),
        safe_divide(F.col("carrier_sum_on_time"), F.col("carrier_rows_on_time"))
        .alias("avg_days_on_time"),
    )


def monthly_late_share(orders, customers, reviews) -> DataFrame:
    """Per purchase month: late, on-time and unclassified fact rows and the late share."""
    w = weighted_orders(orders, customers, reviews).withColumns({
        "year": F.year("order_purchase_timestamp"),
        "month": F.month("order_purchase_timestamp"),
    })
    s = delivery_sums(w, ["year", "month"])
    return s.select(
        "year", "month", "nb_late", "nb_on_time", "nb_unclassified",
        pct_late_expr(F.col("nb_late"), F.col("nb_on_time")).alias("pct_late"),
    )


def delivery_day_quantiles(
    orders, customers, reviews, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Median, 90th and 99th percentile of days to delivery per class.

    Days to delivery are whole days over a bounded calendar range, so the
    class distribution is reduced to a histogram (one row per class and day
    value, weighted by fact rows) and the quantiles are read off its running
    total: the least day value whose cumulative share reaches q.  The result
    is exact, within any error an approximate sketch would be allowed.
    """
    from pyspark.sql import Window

    w = weighted_orders(orders, customers, reviews).where(F.col("status").isNotNull())
    hist = w.groupBy("status", F.col("day_delivered_customer").alias("days")).agg(
        F.sum("fact_rows").alias("n")
    )
    win = Window.partitionBy("status").orderBy("days")
    cum = hist.withColumns({
        "cum": F.sum("n").over(win.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "total": F.sum("n").over(Window.partitionBy("status")),
    })
    picks = [
        F.min(F.when(F.col("cum") >= F.col("total") * F.lit(q), F.col("days"))).alias(
            f"p{round(q * 100):d}"
        )
        for q in quantiles
    ]
    return cum.groupBy("status").agg(F.max("total").cast("long").alias("n_rows"), *picks)


def order_group_scorecard(pairs: DataFrame, orders: DataFrame, reviews: DataFrame,
                          keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: distinct orders, late and on-time among them,
    late share, and the mean score of all review rows of those orders.

    ``pairs`` links orders to groups (``order_id`` plus ``keys``, repeats
    allowed).  An order counts once per group however often it is linked;
    orders missing from the order table are unclassified.  The pairs are
    joined by order first and de-duplicated where they then are, so they move
    once, and not at all on tables bucketed by ``order_id``.  The per-group
    totals are partially aggregated, so a group holding a large share of the
    orders does not gather them in one task.
    """
    status = order_delivery_status(orders)
    summary = review_summary(reviews).select("order_id", "n_scored", "sum_score")
    joined = (
        pairs.select("order_id", *keys)
        .join(status, "order_id", "left")
        .join(summary, "order_id", "left")
        .dropDuplicates(["order_id", *keys])
    )
    per_group = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.count(F.when(F.col("status") == LATE, 1)).alias("nb_late"),
        F.count(F.when(F.col("status") == ON_TIME, 1)).alias("nb_on_time"),
        F.sum("sum_score").alias("score_sum"),
        F.sum("n_scored").alias("scored"),
    )
    return per_group.select(
        *keys,
        F.col("nb_orders").cast("long"), F.col("nb_late").cast("long"),
        F.col("nb_on_time").cast("long"),
        pct_late_expr(F.col("nb_late"), F.col("nb_on_time")).alias("pct_late"),
        safe_divide(F.col("score_sum"), F.col("scored")).alias("avg_review"),
    )


def seller_delivery_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: distinct orders shipped, late and on-time among them, and
    the mean score of all review rows of those orders (see
    :func:`order_group_scorecard`)."""
    return order_group_scorecard(items, orders, reviews, ["seller_id"])


def category_delivery_scorecard(items: DataFrame, products: DataFrame, category_names: DataFrame,
                                orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product category: distinct orders with an item of it, late and
    on-time among them, late share and mean review score of those orders,
    with the category's English name.

    Items without a product row or with no category form the NULL group.
    The fixed translation table is joined to the per-category result, which
    has one row per category.
    """
    from marketlens.operators.products import english_names

    item_categories = items.select("order_id", "product_id").join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    card = order_group_scorecard(item_categories, orders, reviews, ["product_category_name"])
    named = card.join(english_names(category_names), "product_category_name", "left")
    return named.select(
        "product_category_name", "product_category_name_english",
        "nb_orders", "nb_late", "nb_on_time", "pct_late", "avg_review",
    )


def delivery_lanes(items: DataFrame, sellers: DataFrame, orders: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """Per (seller state, buyer state) lane: orders, late and on-time among
    them, late share and mean calendar days to delivery.

    An order travels every lane from the state of one of its sellers to its
    buyer's state and counts once per lane however many items it holds.
    Unknown sellers, orders or buyers give NULL states, which form lanes of
    their own.  (order, seller state) pairs are de-duplicated
    after the order join, where they are; the buyer join is 1:1 on the buyer key.
    """
    seller_states = items.select("order_id", "seller_id").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    ).select("order_id", "seller_state")
    o = delivery_status(delivery_days(orders)).select(
        "order_id", "customer_id", "status", "day_delivered_customer"
    )
    lanes = seller_states.join(o, "order_id", "left").dropDuplicates(["order_id", "seller_state"]).join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    per_lane = lanes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.count(F.when(F.col("status") == LATE, 1)).alias("nb_late"),
        F.count(F.when(F.col("status") == ON_TIME, 1)).alias("nb_on_time"),
        F.avg("day_delivered_customer").alias("avg_delivery_days"),
    )
    return per_lane.select(
        "seller_state", "customer_state",
        F.col("nb_orders").cast("long"), F.col("nb_late").cast("long"),
        F.col("nb_on_time").cast("long"),
        pct_late_expr(F.col("nb_late"), F.col("nb_on_time")).alias("pct_late"),
        "avg_delivery_days",
    )
