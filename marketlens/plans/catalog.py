"""SQL over the marketplace tables of a folder of exports, and checks of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.references import REFERENCES, audit_references
from marketlens.sources.catalog import register_views, run_sql
from marketlens.sources.tables import read_raw

#: Buyers, sellers and map points of every state, with the mean score of its buyers' reviews.
STATES = """
WITH bought AS (
    SELECT customer_state AS state, count(DISTINCT customer_unique_id) AS buyers, avg(review_score) AS mean_score
    FROM market_orders JOIN order_customers USING (customer_id) LEFT JOIN order_reviews USING (order_id)
    GROUP BY customer_state
), sold AS (
    SELECT seller_state AS state, count(*) AS sellers FROM sellers GROUP BY seller_state
), located AS (
    SELECT geolocation_state AS state, count(*) AS points FROM geolocation GROUP BY geolocation_state
)
SELECT * FROM bought FULL JOIN sold USING (state) FULL JOIN located USING (state)
"""


def run_sql_over_tables(spark: SparkSession, root: str, query: str = STATES,
                        whole_table: bool = False) -> DataFrame:
    """Register the core tables of ``root`` as views, then run ``query``.

    The query is SQL over the views ``market_orders``, ``order_customers``,
    ``order_reviews``, ``sellers`` and ``geolocation`` (zip columns renamed,
    geolocation city folded).  With ``whole_table`` it is a table name, and
    the table is scanned whole.
    """
    register_views(spark, root)
    return run_sql(spark, query, whole_table)


def audit_table_references(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Check the references between the tables of ``root``; rows that point nowhere are saved in ``database``."""
    names = {name for ref in REFERENCES for name in (ref.table, ref.target)}
    return audit_references({name: read_raw(spark, root, name) for name in names}, database)
