"""Word statistics of review messages.

Messages are split into word and punctuation tokens by one regular
expression evaluated in the JVM (``regexp_extract_all``), exploded to one
row per token and counted with ordinary aggregations.  *Clean* words are the
tokens of the lower-cased text minus Spark ML's Portuguese stop words and a
fixed list of punctuation, single letters and small numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import removed_words, tokenize


def review_texts(reviews: DataFrame) -> DataFrame:
    """Review rows that carry a message: ``review_id``, ``text`` (byte for byte)."""
    return reviews.where(F.col("review_comment_message").isNotNull()).select(
        "review_id", F.col("review_comment_message").alias("text")
    )


def review_tokens(reviews: DataFrame, lowercase: bool = True,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``review_id``, ``pos`` (0-based), ``word``."""
    texts = reviews.where(F.col("review_comment_message").isNotNull())
    return texts.select(
        "review_id", *keep,
        F.posexplode(tokenize("review_comment_message", lowercase)).alias("pos", "word"),
    ).withColumn("pos", F.col("pos").cast("int"))


def remove_stop_words(tokens: DataFrame) -> DataFrame:
    """Drop stop words and the extra removed tokens (exact matches only)."""
    return tokens.where(~F.col("word").isin(removed_words()))


def clean_review_tokens(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lower-cased tokens without stop words: ``review_id``, ``word``."""
    tokens = review_tokens(reviews, lowercase=True, keep=keep)
    return remove_stop_words(tokens).select("review_id", *keep, "word")


def word_frequencies(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word over the corpus (not documents containing it)."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("frequency"))


def review_word_frequencies(reviews: DataFrame) -> DataFrame:
    """Occurrence count of every clean word."""
    return word_frequencies(clean_review_tokens(reviews))


def raw_token_frequencies(reviews: DataFrame) -> DataFrame:
    """Occurrence count of every raw token, case and punctuation kept."""
    return word_frequencies(review_tokens(reviews, lowercase=False))


def top_words(freq: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with their rank, ties by word ascending.

    The limit plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition travel; the rank is numbered on those rows.
    """
    order = [F.desc("frequency"), F.asc("word")]
    top = freq.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "word", F.col("frequency").cast("long"),
    )


def top_review_words(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent clean words, for the word-counter bar chart."""
    return top_words(review_word_frequencies(reviews), k)


def top_raw_tokens(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent raw tokens, case and punctuation kept."""
    return top_words(raw_token_frequencies(reviews), k)


def word_cloud_weights(freq: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` words of a frequency table, each weighted by frequency over
    the top frequency (1.0 for the most frequent word).  The weights are
    computed on the ``k`` rows only."""
    top = top_words(freq, k)
    return top.select(
        "word", "frequency",
        (F.col("frequency") / F.max("frequency").over(Window.partitionBy())).alias("weight"),
    )


def review_word_cloud(reviews: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` clean review words with their word-cloud weights."""
    return word_cloud_weights(review_word_frequencies(reviews), k)


def top_words_by_score(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent clean words within each review score.

    The rank filter lets Spark keep only the top ``k`` per score inside
    each task before the shuffle, so a score's whole vocabulary is never
    gathered in one place.
    """
    scored = reviews.where(F.col("review_score").isNotNull())
    freq = word_frequencies(clean_review_tokens(scored, keep=["review_score"]), by=["review_score"])
    w = Window.partitionBy("review_score").orderBy(F.desc("frequency"), F.asc("word"))
    ranked = freq.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "review_score", F.col("rank").cast("int"), "word", F.col("frequency").cast("long")
    )


def late_review_top_words(orders: DataFrame, reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent clean words in reviews of late deliveries.

    Late here compares calendar days directly: delivered on a later day
    than promised.  Every review row of a late order counts.
    """
    late = orders.where(
        F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    ).select("order_id")
    late_reviews = reviews.join(late, "order_id", "inner")
    return top_words(review_word_frequencies(late_reviews), k)


def approx_top_words(reviews: DataFrame, k: int = 20,
                     max_items_tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent clean words from one pass with a frequent-items sketch.

    Each task summarizes its words in a sketch of at most
    ``max_items_tracked`` counters and the sketches merge on one task, so
    neither the vocabulary nor the tokens are shuffled.  A reported
    frequency is off by at most a few times N / ``max_items_tracked`` for N
    clean tokens (well under 0.1% of N at the default).
    """
    tokens = clean_review_tokens(reviews)
    sketch = tokens.agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("string").alias("word"),
        F.col("t.count").cast("long").alias("frequency"),
    )
