"""Review text jobs over a folder of marketplace exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import review_mood, sentences
from marketlens.operators import text as t
from marketlens.plans import inputs


def review_texts(spark: SparkSession, root: str) -> DataFrame:
    return t.review_texts(inputs.reviews(spark, root))


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    return t.review_tokens(inputs.reviews(spark, root), lowercase=True)


def raw_review_tokens(spark: SparkSession, root: str) -> DataFrame:
    return t.review_tokens(inputs.reviews(spark, root), lowercase=False)


def clean_review_tokens(spark: SparkSession, root: str) -> DataFrame:
    return t.clean_review_tokens(inputs.reviews(spark, root))


def review_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return t.review_word_frequencies(inputs.reviews(spark, root))


def raw_token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return t.raw_token_frequencies(inputs.reviews(spark, root))


def top_raw_tokens(spark: SparkSession, root: str) -> DataFrame:
    return t.top_raw_tokens(inputs.reviews(spark, root))


def top_review_words(spark: SparkSession, root: str) -> DataFrame:
    return t.top_review_words(inputs.reviews(spark, root))


def review_word_cloud(spark: SparkSession, root: str) -> DataFrame:
    return t.review_word_cloud(inputs.reviews(spark, root))


def top_words_by_score(spark: SparkSession, root: str) -> DataFrame:
    return t.top_words_by_score(inputs.reviews(spark, root))


def late_review_top_words(spark: SparkSession, root: str) -> DataFrame:
    return t.late_review_top_words(inputs.orders(spark, root), inputs.reviews(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return t.approx_top_words(inputs.reviews(spark, root))


def punkt_review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words of every review by sentence, with abbreviations learned from the reviews."""
    return sentences.punkt_review_tokens(inputs.reviews(spark, root))


def review_text_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """How likely each written review's text goes with a score of 4 or 5, to find scores that contradict it."""
    return review_mood.review_text_mismatch(inputs.reviews(spark, root))
