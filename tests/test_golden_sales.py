"""Hand-worked results on the golden tables with made-up items, payments and products."""

import datetime as dt
import math

import pytest

from marketlens.operators.reviews import review_answer_delay
from marketlens.plans import catalog, customers, delivery, geo, payments, sales, text
from marketlens.schemas import RAW_DDL
from tests import golden

DAY = dt.datetime(2017, 1, 1)

# o8 is an unknown order, p9 an unknown product; p3 has no category and livros no translation.
ROWS = {
    "order_items": [
        ("o1", 1, "p1", "s1", DAY, 10.0, 1.0), ("o1", 2, "p2", "s3", DAY, 20.0, 0.0),
        ("o2", 1, "p1", "s1", DAY, 10.0, 2.0), ("o2", 2, "p1", "s1", DAY, 10.0, 2.0),
        ("o3", 1, "p3", "s4", DAY, 5.5, 1.5), ("o5", 1, "p2", "s1", DAY, 20.0, 3.0),
        ("o8", 1, "p9", "s2", DAY, 1.0, 1.0),
    ],
    "order_payments": [
        ("o1", 1, "boleto", 1, 30.0), ("o2", 1, "credit_card", 2, 20.0), ("o2", 2, "voucher", 1, 4.0), ("o2", 3, "voucher", 1, 6.0),
    ],
    "products": [(p, c, *[None] * 7) for p, c in (("p1", "moveis"), ("p2", "livros"), ("p3", None))],
    "category_names": [("moveis", "furniture")],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = golden.write_tables(spark, str(tmp_path_factory.mktemp("sales")))
    for table, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_DDL[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


def rows(df, keys=1):
    found = [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()]
    by_key = {r[:keys] if keys > 1 else r[0]: r[keys:] for r in found}
    assert len(by_key) == len(found)
    return by_key


def test_order_groups(spark, root):
    assert rows(delivery.seller_delivery_scorecard(spark, root)) == {
        "s1": (3, 1, 2, 33.33, 3.0), "s2": (1, 0, 0, None, None), "s3": (1, 0, 1, 0.0, 5.0), "s4": (1, 0, 1, 0.0, None),
    }
    assert rows(delivery.category_delivery_scorecard(spark, root)) == {
        "moveis": ("furniture", 2, 1, 1, 50.0, 2.6667), "livros": (None, 2, 0, 2, 0.0, 4.5), None: (None, 2, 0, 1, 0.0, None),
    }
    assert rows(delivery.delivery_lanes(spark, root), 2) == {("SP", "SP"): (3, 1, 2, 33.33, 11.0), ("SP", None): (2, 0, 1, 0.0, 4.0)}


def test_scorecard_by_year_and_state(spark, root):
    known = (2, 2, 50.0, 1.5, 5.0, 6.0, 2.0, -70.0, 200.0)
    other = (0, 1, 0.0, None, 4.0, None, None, None, None)
    assert rows(delivery.delivery_scorecard_by_year(spark, root)) == {2017: known, 2018: other}
    assert rows(delivery.delivery_scorecard_by_state(spark, root)) == {"SP": known, None: other}


def test_distance_is_null_without_a_centroid(spark, root):
    assert rows(geo.zip_centroids(spark, root)) == {1001: (2, -23.5, -46.5), 1002: (2, -20.5, -43.5)}
    found = rows(geo.seller_customer_distance(spark, root), 2)
    a, b, across = math.radians(-20.5), math.radians(-23.5), math.radians(3)
    apart = 6371 * math.acos(math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(across))
    assert found["o1", 1] == ("s1", 0.0)
    assert found["o1", 2] == ("s3", pytest.approx(apart, abs=1e-3))
    assert found["o3", 1] == ("s4", None) and found["o5", 1] == ("s1", None) and found["o8", 1] == ("s2", None)


def test_reviews_and_buyers(spark, root):
    assert rows(customers.monthly_reviews_by_delivery_status(spark, root), 3) == {
        (2017, 1, "on_time"): (5.0, 1), (2017, 1, "late"): (1.0, 1), (2017, 2, "late"): (2.0, 1),
        (2018, 2, None): (3.0, 1), (None, None, "on_time"): (4.0, 1),
    }
    assert rows(customers.customer_count_by_state_year(spark, root), 2) == {("SP", 2017): (2,), ("SP", 2018): (1,)}
    assert rows(customers.buyer_cohort_retention(spark, root), 3) == {
        (2017, 1, 0): (1, 1, 1.0), (2017, 1, 13): (1, 1, 1.0), (2017, 12, 0): (1, 1, 1.0),
    }
    assert rows(text.late_review_top_words(spark, root)) == {1: ("produto", 1), 2: ("recebi", 1)}
    sent = dt.datetime(2017, 3, 1)
    answered = [(5, sent, sent + dt.timedelta(days=2)), (5, sent, sent + dt.timedelta(days=40)), (5, sent, None), (1, None, sent)]
    reviews = spark.createDataFrame(answered, "review_score int, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    assert rows(review_answer_delay(reviews), 3) == {(2017, 3, 5): (2, 21.0, 50.0)}


def test_payments_and_products(spark, root):
    assert rows(payments.payment_mix_by_month(spark, root), 3) == {
        (2017, 1, "boleto"): (1, 1, 30.0, 50.0, 1.0), (2017, 1, "credit_card"): (1, 1, 20.0, 33.33, 2.0),
        (2017, 1, "voucher"): (1, 2, 10.0, 16.67, 1.0),
    }
    assert rows(geo.products_with_english_category(spark, root)) == {"p1": ("moveis", "furniture"), "p2": ("livros", None), "p3": (None, None)}
    assert rows(sales.products_bought_together(spark, root), 2) == {("p1", "p2"): (1, 0.5, 0.5, 1.25)}


def test_ledger_and_cube(spark, root):
    ledger = rows(sales.order_ledger(spark, root, "golden_ledger"))
    assert ledger["o1"][2:] == ("u1", "SP", "on_time", 2, 2, 3000, 100, 3000, -100, 1, 5.0)
    assert ledger["o2"][2:] == ("u1", "SP", "late", 2, 1, 2000, 400, 3000, 600, 2, 1.5)
    assert ledger["o4"][2:] == ("u1", "SP", None, 0, 0, 0, 0, 0, 0, 1, 3.0)
    cube = rows(sales.sales_cube(spark, root), 7)
    assert cube[False, False, False, None, None, None, None] == (5, 7, 76.5, 10.5)
    assert cube[False, False, True, None, None, None, "moveis"] == (2, 3, 30.0, 5.0)
    assert cube[True, True, False, 2017, 1, "SP", None] == (2, 4, 50.0, 5.0)
    assert cube[False, True, False, None, None, None, None] == (2, 2, 21.0, 4.0)


def test_audit_sets_aside_rows_that_point_nowhere(spark, root):
    for _ in range(2):
        found = rows(catalog.audit_table_references(spark, root), 2)
    assert found == {
        ("market_orders", "customer_id"): (5, 0, 1), ("order_reviews", "order_id"): (6, 0, 1), ("order_items", "order_id"): (7, 0, 1),
        ("order_payments", "order_id"): (4, 0, 0), ("order_items", "product_id"): (7, 0, 1), ("order_items", "seller_id"): (7, 0, 0),
        ("products", "product_category_name"): (3, 1, 1), ("order_customers", "customer_zip_code_prefix"): (4, 0, 0),
        ("sellers", "seller_zip_code_prefix"): (5, 0, 1),
    }
    assert [r.order_id for r in spark.table("unmatched_order_items_order_id").collect()] == ["o8"]
