"""How likely an order is to arrive after its promised date, judged when it is placed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import days_between

#: Days after the promised date by which even late orders have arrived.
SETTLED_DAYS = 30

#: What every order gets when no earlier order tells anything.
UNKNOWN = 0.5

FEATURES = ["promised_days", "log_promised_days", "weekend", "nb_items", "nb_seller_states", "seller_in_state"]


def purchase_features(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """``orders`` with ``FEATURES``, all of them known at purchase and none NULL."""
    sold = (
        items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("order_id").agg(F.count("*").alias("n"), F.collect_set("seller_state").alias("states"))
    )
    places = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").join(sold, "order_id", "left")
    promised = days_between("order_purchase_timestamp", "order_estimated_delivery_date")
    features = {
        "promised_days": promised,
        "log_promised_days": F.log1p(F.greatest(promised, F.lit(0))),
        "weekend": (F.weekday("order_purchase_timestamp") >= 5).cast("int"),
        "nb_items": F.col("n"),
        "nb_seller_states": F.size("states"),
        "seller_in_state": F.array_contains("states", F.col("customer_state")).cast("int"),
    }
    return places.select(*orders.columns, *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in features.items()))


def late_delivery_risk(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``p_late`` of every order placed at ``cutoff`` or later, learned from earlier ones.

    A logistic regression learns from orders that had arrived before the cutoff
    and were promised at least ``SETTLED_DAYS`` before it: among later ones, the
    late would be missing because they are still on their way.  Status and
    delivery times of the judged orders play no part.
    """
    known = purchase_features(orders, customers, items, sellers)
    start = F.lit(cutoff).cast("timestamp_ntz")
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    settled = known.where(
        (F.col("order_purchase_timestamp") < start) & (delivered < start) & (promised < F.lit(cutoff - dt.timedelta(days=SETTLED_DAYS)).cast("timestamp_ntz"))
    ).select(*FEATURES, (F.to_date(delivered) > F.to_date(promised)).cast("double").alias("late"))
    judged = known.where(F.col("order_purchase_timestamp") >= start)
    if settled.isEmpty():
        return judged.select("order_id", F.lit(UNKNOWN).alias("p_late"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", regParam=1e-4, family="multinomial"),
    ]).fit(settled)
    # With punctual orders only, the model knows a single class.
    late = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return model.transform(judged).select("order_id", late.alias("p_late"))
