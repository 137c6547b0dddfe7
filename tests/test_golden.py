"""Hand-worked results on the golden tables."""

import pytest

from marketlens.plans import customers, delivery, geo, text
from tests import golden


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_facts_keep_each_review_and_drop_unknown_orders(spark, root):
    facts = delivery.order_facts(spark, root)
    ids = sorted(r.order_id for r in facts.select("order_id").collect())
    assert ids == ["o1", "o2", "o2", "o3", "o4", "o5"]
    assert "r6" not in {r.review_id for r in facts.collect()}


def test_delivery_days_and_status(spark, root):
    days = {r[0]: tuple(r[1:]) for r in rows(delivery.order_delivery_days(spark, root))}
    assert days == {
        "o1": (1, 9, 9), "o2": (6, 16, 15), "o3": (3, 8, 20),
        "o4": (2, None, 19), "o5": (None, 4, 9),
    }
    status = dict(rows(delivery.order_delivery_status(spark, root)))
    assert status == {"o1": "on_time", "o2": "late", "o3": "on_time", "o4": None, "o5": "on_time"}


def test_delivery_scorecard(spark, root):
    (row,) = rows(delivery.delivery_scorecard(spark, root))
    assert row == (2, 3, 40.0, 1.5, 4.5, 6.0, 2.0, -66.67, 200.0)


def test_unrounded_class_means(spark, root):
    assert rows(delivery.review_score_by_delivery(spark, root)) == [(1.5, 4.5)]
    assert rows(delivery.carrier_days_by_delivery(spark, root)) == [(6.0, 2.0)]
    assert rows(delivery.delivery_counts(spark, root)) == [(2, 3)]
    assert rows(delivery.late_percent(spark, root)) == [(40.0,)]


def test_class_rows_add_up_to_fact_rows(spark, root):
    share = delivery.monthly_late_share(spark, root).groupBy().sum(
        "nb_late", "nb_on_time", "nb_unclassified").first()
    assert sum(share) == delivery.order_facts(spark, root).count()


def test_scorecard_of_empty_input(spark, root):
    from marketlens.operators import delivery as d
    from marketlens.plans import inputs

    orders = inputs.orders(spark, root).limit(0)
    (row,) = rows(d.delivery_scorecard(orders, inputs.customers(spark, root),
                                       inputs.reviews(spark, root)))
    assert row == (0, 0, None, None, None, None, None, None, None)


def test_customers_per_year(spark, root):
    assert sorted(rows(customers.customers_per_year(spark, root))) == [(2017, 2), (2018, 1)]
    assert sorted(rows(customers.customer_count_panel(spark, root))) == [(2017, 2), (2018, 1)]


def test_monthly_review_trend_order_and_labels(spark, root):
    got = [(r.seq, r.date, r.avg_review, r.nb_orders)
           for r in customers.monthly_review_trend(spark, root).orderBy("seq").collect()]
    assert got == [(1, "Jan-2017", 3.0, 2), (2, "Feb-2017", 2.0, 1),
                   (3, "Feb-2018", 3.0, 1), (4, "N/A-", 4.0, 1)]


def test_customer_addresses(spark, root):
    assert customers.customer_addresses(spark, root).count() == 3


def test_seller_city_centroids(spark, root):
    got = {r.city: (r.nb_seller, round(r.lat, 9), round(r.lng, 9))
           for r in geo.seller_city_centroids(spark, root).collect()}
    assert got == {"sao paulo": (5, -22.8, -45.8), "osasco": (1, -21.0, -44.0)}
    (box,) = rows(geo.seller_map_bounds(spark, root))
    assert tuple(round(v, 9) for v in box) == (-22.8, -45.8, -21.0, -44.0)


def test_customer_zip_centroids(spark, root):
    got = sorted((r.zipcode, r.city, r.nb_customer, r.lat, r.lng)
                 for r in geo.customer_zip_centroids(spark, root).collect())
    assert got == [(1001, "sao paulo", 4, -23.5, -46.5), (1002, "osasco", 1, -21.0, -44.0),
                   (1002, "sao paulo", 1, -20.0, -43.0)]


def test_centroids_equal_the_plain_pair_join(spark, root):
    from pyspark.sql import functions as F

    pairs = geo.sellers_with_geo(spark, root).where(F.col("geolocation_lat").isNotNull())
    plain = pairs.groupBy(F.col("geolocation_city").alias("city")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("geolocation_lat").alias("lat"))
    want = {r.city: (r.n, round(r.lat, 9)) for r in plain.collect()}
    got = {r.city: (r.nb_seller, round(r.lat, 9))
           for r in geo.seller_city_centroids(spark, root).collect()}
    assert got == want


def test_sellers_without_points_are_kept_once(spark, root):
    pairs = geo.sellers_with_geo(spark, root)
    per_seller = dict(rows(pairs.groupBy("seller_id").count()))
    assert per_seller == {"s1": 2, "s2": 2, "s3": 2, "s4": 1, "s5": 1}


def test_clean_word_frequencies(spark, root):
    got = dict(rows(text.review_word_frequencies(spark, root)))
    assert got == {"produto": 3, "ótimo": 2, "9": 1, "nota": 1, "preço": 1,
                   "recebi": 1, "ruim": 1}


def test_top_words_rank_ties_by_word(spark, root):
    got = rows(text.top_review_words(spark, root))
    assert got[:3] == [(1, "produto", 3), (2, "ótimo", 2), (3, "9", 1)]
    assert [r[0] for r in got] == list(range(1, 8))


def _plain_panel(facts):
    """The panel computed row by row over fact rows (brute force)."""
    from pyspark.sql import functions as F

    from marketlens.operators.delivery import delivery_days, delivery_status

    s = delivery_status(delivery_days(facts))
    late, on = F.col("status") == "late", F.col("status") == "on_time"
    agg = s.agg(
        F.count(F.when(late, 1)).alias("nl"), F.count(F.when(on, 1)).alias("no"),
        F.avg(F.when(late, F.col("review_score"))).alias("rl"),
        F.avg(F.when(on, F.col("review_score"))).alias("ro"),
        F.avg(F.when(late, F.col("day_delivered_carrier"))).alias("dl"),
        F.avg(F.when(on, F.col("day_delivered_carrier"))).alias("do"),
    ).first()
    return agg.nl, agg.no, agg.rl, agg.ro, agg.dl, agg.do


def test_weighted_panel_with_repeated_buyer_rows(spark):
    from marketlens.operators import delivery as d
    from marketlens.operators.conform import conform_customers
    from marketlens.operators.joins import order_facts

    orders = golden.raw(spark, "market_orders")
    reviews = golden.raw(spark, "order_reviews")
    # A buyer table whose key repeats: c2 twice, c3 three times.
    customers = conform_customers(golden.raw(spark, "order_customers"))
    repeated = customers.unionAll(customers.where("customer_id in ('c2', 'c3')")).unionAll(
        customers.where("customer_id = 'c3'"))
    sums = d.delivery_sums(d.weighted_orders(orders, repeated, reviews, unique_buyers=False)).first()
    nl, no, rl, ro, dl, do = _plain_panel(order_facts(orders, repeated, reviews))
    assert (sums.nb_late, sums.nb_on_time) == (nl, no)
    assert sums.score_sum_late / sums.scored_late == rl
    assert sums.score_sum_on_time / sums.scored_on_time == ro
    assert sums.carrier_sum_late / sums.carrier_rows_late == dl
    assert sums.carrier_sum_on_time / sums.carrier_rows_on_time == do


def test_monthly_with_repeated_buyer_rows(spark):
    from pyspark.sql import functions as F

    from marketlens.operators import reviews as r
    from marketlens.operators.conform import conform_customers
    from marketlens.operators.joins import order_facts

    orders = golden.raw(spark, "market_orders")
    reviews = golden.raw(spark, "order_reviews")
    customers = conform_customers(golden.raw(spark, "order_customers"))
    repeated = customers.unionAll(customers.where("customer_id = 'c2'"))
    got = {(x.year, x.month): (x.avg_review, x.nb_orders)
           for x in r.monthly_reviews(orders, repeated, reviews, unique_buyers=False).collect()}
    facts = order_facts(orders, repeated, reviews).where("review_score is not null")
    want = {(x.y, x.m): (x.a, x.n) for x in facts.groupBy(
        F.year("review_creation_date").alias("y"), F.month("review_creation_date").alias("m")
    ).agg(F.avg("review_score").alias("a"), F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
