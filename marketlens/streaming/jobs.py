"""Streaming jobs over arriving files of the marketplace tables.

Every job reads arriving files with the table's fixed schema and records its
progress in a checkpoint folder, so a restart resumes where the last run
committed: nothing is lost and nothing is counted twice.  No row is dropped
for arriving late, and yet the streams keep no state: each micro-batch is
summed up on its own and appended to a log (:mod:`marketlens.streaming.changelog`),
which is added up when a figure is read.

``trigger`` defaults to ``availableNow``: process everything that has
arrived, then stop (a scheduled run).  Pass ``{"processingTime": "1 minute"}``
to keep a job running.  ``max_files`` caps the files read per micro-batch,
so a large backlog is worked off in bounded batches rather than one.  Static
tables joined to a stream (buyers, orders) are read as of the job's start.

The ``run_*`` functions wait for a finite run and return the current result.
To manage a query yourself, start a stream from :func:`read_arriving` with
``foreachBatch(append_changes(log, summary))``, where ``summary`` is one of the
``*_summary`` functions, and read the figure with its ``current_*`` function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.operators import delivery as d
from marketlens.operators import reviews as r
from marketlens.operators.text import clean_review_tokens
from marketlens.schemas import raw_schema
from marketlens.streaming.changelog import append_changes, compact, totals

AVAILABLE_NOW = {"availableNow": True}


def read_arriving(spark: SparkSession, source: str, table: str, file_format: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of ``table`` from files arriving under ``source``."""
    reader = spark.readStream.schema(raw_schema(table)).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def ingest(spark: SparkSession, source: str, table: str, target: str, checkpoint: str,
           trigger: dict | None = None, wait: bool = True,
           max_files: int | None = None) -> StreamingQuery:
    """Append arriving rows of ``table`` to the Parquet table at ``target``.

    The file sink records every committed micro-batch in the table's own
    metadata log, and readers of ``target`` see exactly the committed
    files, so each source row lands once per occurrence, repeats kept.
    """
    stream = read_arriving(spark, source, table, max_files_per_trigger=max_files)
    query = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(target)
    )
    return _finish(query, wait)


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The rows an :func:`ingest` job has committed to ``target``."""
    return spark.read.schema(raw_schema(table)).parquet(target)


def _log_summaries(stream: DataFrame, summarize: Callable[[DataFrame], DataFrame], target: str,
                   checkpoint: str, trigger: dict | None) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(append_changes(target, summarize))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return _finish(query, wait=True)


# --- distinct customers per year ------------------------------------------

YEAR_PERSONS = "year INT, customer_unique_id STRING"


def year_person_summary(purchases: DataFrame) -> DataFrame:
    """The distinct (year, person) pairs of a batch of orders with their buyers."""
    year = F.year("order_purchase_timestamp").cast("int").alias("year")
    return purchases.select(year, "customer_unique_id").distinct()


def run_customers_per_year(spark: SparkSession, orders_source: str, customers: DataFrame,
                           target: str, checkpoint: str, trigger: dict | None = None,
                           max_files: int | None = None) -> DataFrame:
    """``customers`` is the conformed buyer table; a person counts once per year
    whenever their orders arrive."""
    orders = read_arriving(spark, orders_source, "market_orders", max_files_per_trigger=max_files)
    purchases = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    _log_summaries(purchases, year_person_summary, target, checkpoint, trigger)
    return current_customers_per_year(spark, target)


def current_customers_per_year(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType.fromDDL(YEAR_PERSONS)
    pairs = totals(spark, target, schema.names, schema)
    return pairs.groupBy("year").agg(F.count("customer_unique_id").alias("nb_customers"))


# --- delivery scorecard ---------------------------------------------------

REVIEW_SUMMARY = "order_id STRING, n_review_rows BIGINT, n_scored BIGINT, sum_score BIGINT"


def order_review_summary(reviews: DataFrame) -> DataFrame:
    """Per order, review rows, scored rows and score sum of a batch of reviews."""
    return d.review_summary(reviews).select(
        "order_id", F.col("n_review_rows").cast("long"), F.col("n_scored").cast("long"),
        F.col("sum_score").cast("long"),
    )


def run_delivery_scorecard(spark: SparkSession, reviews_source: str, orders: DataFrame,
                           customers: DataFrame, target: str, checkpoint: str,
                           trigger: dict | None = None,
                           max_files: int | None = None) -> DataFrame:
    reviews = read_arriving(spark, reviews_source, "order_reviews", max_files_per_trigger=max_files)
    _log_summaries(reviews, order_review_summary, target, checkpoint, trigger)
    return current_delivery_scorecard(spark, target, orders, customers)


def current_delivery_scorecard(spark: SparkSession, target: str, orders: DataFrame,
                               customers: DataFrame) -> DataFrame:
    """The panel over the orders and the review summaries logged so far."""
    summary = totals(spark, target, ["order_id"], StructType.fromDDL(REVIEW_SUMMARY))
    return d.delivery_scorecard(orders, customers, None, summary=summary)


# --- monthly reviews ------------------------------------------------------

REVIEW_MONTHS = "order_id STRING, year INT, month INT, n_scored BIGINT, sum_score BIGINT"


def review_month_summary(reviews: DataFrame) -> DataFrame:
    """Per (order, survey month), scored rows and score sum of a batch of reviews.

    Late answers add to the month they belong to, however late they come.
    """
    return r.scored_review_months(reviews).select(
        "order_id", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("n_scored").cast("long"), F.col("sum_score").cast("long"),
    )


def run_monthly_reviews(spark: SparkSession, reviews_source: str, orders: DataFrame,
                        customers: DataFrame, target: str, checkpoint: str,
                        trigger: dict | None = None,
                        max_files: int | None = None) -> DataFrame:
    reviews = read_arriving(spark, reviews_source, "order_reviews", max_files_per_trigger=max_files)
    _log_summaries(reviews, review_month_summary, target, checkpoint, trigger)
    return current_monthly_reviews(spark, target, orders, customers)


def current_monthly_reviews(spark: SparkSession, target: str, orders: DataFrame,
                            customers: DataFrame) -> DataFrame:
    keys = ["order_id", "year", "month"]
    months = totals(spark, target, keys, StructType.fromDDL(REVIEW_MONTHS))
    return r.monthly_reviews(orders, customers, None, months=months)


# --- clean word frequencies -----------------------------------------------

WORD_FREQUENCIES = "word STRING, frequency BIGINT"


def word_summary(reviews: DataFrame) -> DataFrame:
    """Clean-word occurrence counts of a batch of reviews."""
    return clean_review_tokens(reviews).groupBy("word").agg(
        F.count(F.lit(1)).cast("long").alias("frequency")
    )


def run_word_frequencies(spark: SparkSession, reviews_source: str, target: str,
                         checkpoint: str, trigger: dict | None = None,
                         max_files: int | None = None) -> DataFrame:
    reviews = read_arriving(spark, reviews_source, "order_reviews", max_files_per_trigger=max_files)
    _log_summaries(reviews, word_summary, target, checkpoint, trigger)
    return current_word_frequencies(spark, target)


def current_word_frequencies(spark: SparkSession, target: str) -> DataFrame:
    return totals(spark, target, ["word"], StructType.fromDDL(WORD_FREQUENCIES))


def compact_log(spark: SparkSession, log: str, kind: str) -> int | None:
    """Snapshot the change log of a running job so later reads stay short.

    ``kind`` names the job's result: ``customers_per_year``,
    ``delivery_scorecard``, ``monthly_reviews`` or ``word_frequencies``.
    """
    keys, ddl = {
        "customers_per_year": (["year", "customer_unique_id"], YEAR_PERSONS),
        "delivery_scorecard": (["order_id"], REVIEW_SUMMARY),
        "monthly_reviews": (["order_id", "year", "month"], REVIEW_MONTHS),
        "word_frequencies": (["word"], WORD_FREQUENCIES),
    }[kind]
    return compact(spark, log, keys, StructType.fromDDL(ddl))

