"""Physical plan shape: single scans, pruned columns, Python only where needed."""

import os

import pytest

from marketlens.plans import delivery, geo, text


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_scans_orders_and_reviews_once_without_python(spark, root):
    p = plan(delivery.delivery_scorecard(spark, root))
    assert p.count("FileScan parquet") == 2
    assert "market_orders.parquet" in p and "order_reviews.parquet" in p
    assert "order_customers.parquet" not in p
    assert "EvalPython" not in p
    reviews_scan = [line for line in p.split("\n") if "order_reviews.parquet" in line][0]
    assert "ReadSchema: struct<order_id:string,review_score:int>" in reviews_scan


def test_state_scorecard_reads_only_the_state_of_buyers(spark, root):
    p = plan(delivery.delivery_scorecard_by_state(spark, root))
    scan = [line for line in p.split("\n") if "order_customers.parquet" in line][0]
    assert "ReadSchema: struct<customer_id:string,customer_state:string>" in scan


def test_city_folding_runs_after_the_point_reduction(spark, root):
    lines = plan(geo.seller_city_centroids(spark, root)).split("\n")
    python = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    assert len(python) == 1
    assert "HashAggregate" in lines[python[0] + 1]


def test_top_words_per_score_limit_before_the_shuffle(spark, root):
    p = plan(text.top_words_by_score(spark, root))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_words_use_a_per_partition_top_k(spark, root):
    assert "TakeOrderedAndProject" in plan(text.top_review_words(spark, root))


def test_panel_year_filter_reaches_the_scan(spark, root):
    from marketlens.plans import customers

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(customers.customer_count_panel(spark, root))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in p.split("\n") if "market_orders.parquet" in line][0]
    pushed = scan[scan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(order_purchase_timestamp" in pushed
    assert "LessThan(order_purchase_timestamp" in pushed


def test_in_years_merges_consecutive_years(spark):
    import datetime as dt

    from marketlens.functions.dates import in_years

    df = spark.createDataFrame(
        [(dt.datetime(y, m, 1),) for y in (2015, 2016, 2017, 2018, 2020) for m in (1, 12)],
        "t timestamp_ntz")
    got = sorted({r.t.year for r in df.where(in_years("t", [2018, 2016, 2017, 2020])).collect()})
    assert got == [2016, 2017, 2018, 2020]
