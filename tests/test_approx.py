"""Approximate queries stay within their stated error on real tables."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import customers, delivery, text
from marketlens.plans.inputs import facts_inputs


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_approx_customers_per_year_within_two_percent(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    exact = {r.year: r.nb_customers for r in customers.customers_per_year(spark, root).collect()}
    approx = {r.year: r.nb_customers
              for r in customers.approx_customers_per_year(spark, root).collect()}
    assert set(approx) == set(exact)
    for year, n in exact.items():
        if n < 100:
            assert approx[year] == n
        else:
            assert abs(approx[year] - n) <= 0.02 * n


def test_approx_top_words_within_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    freq = {r.word: r.frequency for r in text.review_word_frequencies(spark, root).collect()}
    n = sum(freq.values())
    f20 = sorted(freq.values(), reverse=True)[19]
    got = {r.word: r.frequency for r in text.approx_top_words(spark, root).collect()}
    assert len(got) <= 20
    assert all(abs(f - freq[w]) <= 0.001 * n for w, f in got.items())
    assert all(w in got for w, f in freq.items() if f > f20 + 0.002 * n)
    assert all(freq[w] >= f20 - 0.002 * n for w in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_day_quantiles_against_sorted_fact_rows(spark, data_root, scale):
    from marketlens.operators.delivery import delivery_days, delivery_status
    from marketlens.operators.joins import order_facts

    root = os.path.join(data_root, scale)
    facts = delivery_status(delivery_days(order_facts(*facts_inputs(spark, root))))
    got = {r.status: r for r in delivery.approx_delivery_day_quantiles(spark, root).collect()}
    for status in ("late", "on_time"):
        days = sorted(r[0] for r in facts.where(F.col("status") == status)
                      .select("day_delivered_customer").collect())
        assert got[status].n_rows == len(days)
        for q, v in ((0.5, got[status].p50), (0.9, got[status].p90), (0.99, got[status].p99)):
            assert v in days
            assert sum(d <= v for d in days) / len(days) >= q - 0.01
            assert sum(d < v for d in days) / len(days) <= q + 0.01


def test_approx_top_words_at_larger_scale(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    freq = {r.word: r.frequency for r in text.review_word_frequencies(spark, root).collect()}
    n = sum(freq.values())
    f20 = sorted(freq.values(), reverse=True)[19]
    got = {r.word: r.frequency for r in text.approx_top_words(spark, root).collect()}
    assert len(got) == 20
    assert all(abs(f - freq[w]) <= 0.001 * n for w, f in got.items())
    assert all(w in got for w, f in freq.items() if f > f20 + 0.002 * n)
