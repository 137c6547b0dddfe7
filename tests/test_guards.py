"""Wrong or missing input shows, and never changes a figure silently."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.types import strict_cast
from marketlens.operators.orders import order_status_funnel
from marketlens.operators.products import freight_share_by_category
from marketlens.sources import catalog
from marketlens.sources.csv import read_csv


def test_integers_do_not_lose_fractions(spark):
    whole = spark.createDataFrame([(4.0,), (None,)], "score double").select(strict_cast(F.col("score"), "score", spark.range(1).schema[0].dataType))
    assert [r[0] for r in whole.collect()] == [4, None]
    with pytest.raises(Exception, match="does not parse"):
        spark.createDataFrame([(4.7,)], "score double").select(strict_cast(F.col("score"), "score", spark.range(1).schema[0].dataType)).collect()


def test_unknown_extra_tables_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="order_item"):
        catalog.ingest_tables(spark, scratch, "default", extra=["order_item"])


def test_csv_columns_bind_by_name_in_every_file(spark, scratch):
    os.makedirs(f"{scratch}/sellers")
    with open(f"{scratch}/sellers/a.csv", "w") as a, open(f"{scratch}/sellers/b.csv", "w") as b:
        a.write(",seller_id,seller_zip_code_prefix,seller_city,seller_state\n0,s1,1001,niteroi,RJ\n")
        b.write(",seller_state,seller_id,seller_city,seller_zip_code_prefix\n0,SP,s2,santos,1002\n")
    rows = read_csv(spark, f"{scratch}/sellers", "sellers").orderBy("seller_id").collect()
    assert [tuple(r) for r in rows] == [("s1", 1001, "niteroi", "RJ"), ("s2", 1002, "santos", "SP")]


def test_a_failed_save_keeps_the_earlier_table(spark, scratch):
    catalog.ensure_database(spark, "guarded", scratch)
    catalog.save_table(spark.range(5), "numbers", "guarded")
    with pytest.raises(Exception, match="made to fail"):
        catalog.save_table(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "numbers", "guarded")
    assert spark.table("guarded.numbers").count() == 5
    catalog.save_table(spark.table("guarded.numbers").where("id < 3"), "numbers", "guarded")
    assert spark.table("guarded.numbers").count() == 3


def test_status_funnel(spark):
    may, hour = dt.datetime(2017, 5, 2, 10), dt.timedelta(hours=1)
    rows = [("delivered", may, may + hour), ("delivered", may, may + 2 * hour), ("lost", may, None), ("canceled", dt.datetime(2017, 6, 1), None)]
    orders = spark.createDataFrame(rows, "order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz")
    found = {r.month: r for r in order_status_funnel(orders).collect()}
    assert (found[5].nb_orders, found[5].nb_delivered, found[5].nb_other, found[5].median_approval_hours) == (3, 2, 1, 1.5)
    assert (found[6].nb_orders, found[6].nb_canceled, found[6].nb_other, found[6].median_approval_hours) == (1, 1, 0, None)


def test_freight_share(spark):
    items = spark.createDataFrame([("p1", 10.0, 1.0), ("p1", 10.0, 0.0), ("p2", 0.0, 2.0), ("p9", 5.0, 5.0)], "product_id string, price double, freight_value double")
    products = spark.createDataFrame([("p1", "moveis"), ("p2", "livros")], "product_id string, product_category_name string")
    names = spark.createDataFrame([("moveis", "furniture")], "product_category_name string, product_category_name_english string")
    found = {r[0]: tuple(r[1:]) for r in freight_share_by_category(items, products, names).collect()}
    assert found == {"moveis": ("furniture", 2, 20.0, 1.0, 0.05, 0.5), "livros": (None, 1, 0.0, 2.0, None, 0.0), None: (None, 1, 5.0, 5.0, 1.0, 0.0)}
