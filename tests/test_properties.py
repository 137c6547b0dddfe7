"""Property tests of the column functions against plain Python."""

import datetime as dt
import unicodedata

import numpy as np
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.functions.dates import days_between
from marketlens.functions.numeric import round2
from marketlens.functions.text import TOKEN_PATTERN, ascii_fold, tokenize

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=50))
def test_round2_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(df.x)).collect()]
    assert got == [float(np.rint(v * 100) / 100) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(1990, 1, 1),
                                       max_value=dt.datetime(2030, 1, 1)),
                          st.datetimes(min_value=dt.datetime(1990, 1, 1),
                                       max_value=dt.datetime(2030, 1, 1))),
                min_size=1, max_size=30))
def test_days_between_matches_date_difference(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(days_between("a", "b")).collect()]
    assert got == [(b.date() - a.date()).days for a, b in pairs]


# Letters with and without precomposed accents, a combining accent, digits,
# punctuation runs, blanks of several kinds and an emoji.
ALPHABET = list("aáãçéÉoÓ ü1 0.,-'!?…\r\n\t’\"()") + ["\u00a0", "\U0001F44D", "\u0301", "\u0130"]
TEXT = st.text(alphabet=st.sampled_from(ALPHABET), max_size=40)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokens_match_python_regex(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r[0]) for r in df.select(tokenize("t", lowercase=True)).collect()]
    pattern = TOKEN_PATTERN.replace(r"\x0B", "\x0b")
    assert got == [regex.findall(pattern, t.lower()) for t in texts]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_fold_matches_unicodedata(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(ascii_fold("t")).collect()]
    want = [unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode("ascii")
            for t in texts]
    assert got == want


# Made-up small marketplaces: order ids, buyer keys with repeats, reviews that
# repeat or name unknown orders, and dates that may be missing.
DAY = st.integers(min_value=0, max_value=60)
ORDER = st.tuples(st.integers(0, 3), DAY, st.one_of(st.none(), DAY), st.one_of(st.none(), DAY),
                  DAY, st.integers(0, 23))
REVIEW = st.tuples(st.integers(0, 9), st.one_of(st.none(), st.integers(1, 5)),
                   st.one_of(st.none(), DAY))


@SETTINGS
@given(st.lists(ORDER, min_size=1, max_size=12), st.lists(REVIEW, max_size=20),
       st.lists(st.integers(0, 3), max_size=8))
def test_weighted_scorecard_equals_brute_force(spark, orders, reviews, buyers):
    from pyspark.sql import functions as F

    from marketlens.operators import delivery as d
    from marketlens.operators import reviews as r
    from marketlens.operators.joins import order_facts
    from marketlens.schemas import RAW_DDL

    base = dt.datetime(2017, 1, 1)

    def at(day, hour=0):
        return None if day is None else base + dt.timedelta(days=day, hours=hour)

    o = spark.createDataFrame(
        [(f"o{i}", f"c{c}", "delivered", at(p, h), None, at(k, h), at(g, 5), at(e))
         for i, (c, p, k, g, e, h) in enumerate(orders)], RAW_DDL["market_orders"])
    c = spark.createDataFrame([(f"c{b}", f"u{b}", 1000 + b, "x", "SP") for b in buyers],
                              "customer_id string, customer_unique_id string, "
                              "zip_code_prefix_id int, customer_city string, customer_state string")
    rv = spark.createDataFrame(
        [(f"r{j}", f"o{oi}", s, None, None, at(day), None) for j, (oi, s, day) in enumerate(reviews)],
        RAW_DDL["order_reviews"])

    facts = d.delivery_status(d.delivery_days(order_facts(o, c, rv)))
    sums = d.delivery_sums(d.weighted_orders(o, c, rv, unique_buyers=False)).first()
    for status in ("late", "on_time"):
        rows = facts.where(F.col("status") == status)
        assert sums[f"nb_{status}"] == rows.count()
        scored = rows.where(F.col("review_score").isNotNull())
        assert sums[f"scored_{status}"] == scored.count()
        assert sums[f"score_sum_{status}"] == (scored.agg(F.sum("review_score")).first()[0] or 0)
        carrier = rows.where(F.col("day_delivered_carrier").isNotNull())
        assert sums[f"carrier_rows_{status}"] == carrier.count()
        assert sums[f"carrier_sum_{status}"] == (
            carrier.agg(F.sum("day_delivered_carrier")).first()[0] or 0)
    assert sums["nb_unclassified"] == facts.where(F.col("status").isNull()).count()

    monthly = {(x.year, x.month): (x.avg_review, x.nb_orders)
               for x in r.monthly_reviews(o, c, rv, unique_buyers=False).collect()}
    scored_facts = facts.where(F.col("review_score").isNotNull())
    want = {(x.y, x.m): (x.a, x.n) for x in scored_facts.groupBy(
        F.year("review_creation_date").alias("y"), F.month("review_creation_date").alias("m")
    ).agg(F.avg("review_score").alias("a"), F.count(F.lit(1)).alias("n")).collect()}
    assert monthly == want

    # With a buyer table keyed by customer_id, the default path (no buyer
    # join) gives the same sums as the weighted one.
    unique = c.dropDuplicates(["customer_id"])
    keyed = d.delivery_sums(d.weighted_orders(o, unique, rv)).first()
    weighted = d.delivery_sums(d.weighted_orders(o, unique, rv, unique_buyers=False)).first()
    assert keyed == weighted
