"""Streaming jobs resume from their checkpoint without loss or repeats."""

import glob
import os
from collections import Counter

import pytest
from marketlens.operators import delivery as d
from marketlens.operators import reviews as r
from marketlens.operators import text as t
from marketlens.operators.conform import conform_customers
from marketlens.streaming import jobs
from tests import golden


def rows(df):
    return Counter(tuple(x) for x in df.collect())


@pytest.fixture()
def tables(spark):
    return {name: golden.raw(spark, name) for name in golden.ROWS}


def arrive(df, source, part):
    df.coalesce(1).write.mode("append").parquet(os.path.join(source, part))


def source_glob(source):
    return os.path.join(source, "*")


def test_ingest_is_exactly_once_across_restarts(spark, scratch, tables):
    reviews = tables["order_reviews"]
    first, later = reviews.where("review_id <= 'r3'"), reviews.where("review_id > 'r3'")
    src, target, ck = (os.path.join(scratch, p) for p in ("src", "target", "ck"))
    arrive(first.union(first.limit(1)), src, "a")  # a repeated source row stays repeated
    jobs.ingest(spark, source_glob(src), "order_reviews", target, ck)
    jobs.ingest(spark, source_glob(src), "order_reviews", target, ck)  # nothing new
    arrive(later, src, "b")
    jobs.ingest(spark, source_glob(src), "order_reviews", target, ck)
    got = rows(jobs.read_table(spark, target, "order_reviews"))
    assert got == rows(reviews) + rows(first.limit(1))


def test_streaming_figures_equal_batch_after_restarts(spark, scratch, tables):
    orders, reviews = tables["market_orders"], tables["order_reviews"]
    customers = conform_customers(tables["order_customers"])
    src, ck = os.path.join(scratch, "reviews"), os.path.join(scratch, "ck")
    arrive(reviews.where("review_id in ('r2', 'r5')"), src, "a")
    jobs.run_delivery_scorecard(spark, source_glob(src), orders, customers,
                                os.path.join(scratch, "score"), ck + "1")
    jobs.run_monthly_reviews(spark, source_glob(src), orders, customers,
                             os.path.join(scratch, "monthly"), ck + "2")
    jobs.run_word_frequencies(spark, source_glob(src), os.path.join(scratch, "words"), ck + "3")
    arrive(reviews.where("review_id not in ('r2', 'r5')"), src, "b")
    score = jobs.run_delivery_scorecard(spark, source_glob(src), orders, customers,
                                        os.path.join(scratch, "score"), ck + "1")
    monthly = jobs.run_monthly_reviews(spark, source_glob(src), orders, customers,
                                       os.path.join(scratch, "monthly"), ck + "2")
    words = jobs.run_word_frequencies(spark, source_glob(src), os.path.join(scratch, "words"),
                                      ck + "3")
    assert rows(score) == rows(d.delivery_scorecard(orders, customers, reviews))
    assert rows(monthly) == rows(r.monthly_reviews(orders, customers, reviews))
    assert rows(words) == rows(t.review_word_frequencies(reviews))


def test_compacted_log_reads_the_same(spark, scratch, tables):
    reviews = tables["order_reviews"]
    src, log, ck = (os.path.join(scratch, p) for p in ("src", "log", "ck"))
    arrive(reviews.where("review_id <= 'r2'"), src, "a")
    jobs.run_word_frequencies(spark, source_glob(src), log, ck)
    arrive(reviews.where("review_id > 'r2' and review_id <= 'r4'"), src, "b")
    jobs.run_word_frequencies(spark, source_glob(src), log, ck)
    assert jobs.compact_log(spark, log, "word_frequencies") is not None
    assert jobs.compact_log(spark, log, "word_frequencies") is not None  # again: same snapshot
    arrive(reviews.where("review_id > 'r4'"), src, "c")
    got = jobs.run_word_frequencies(spark, source_glob(src), log, ck)
    assert rows(got) == rows(t.review_word_frequencies(reviews))
