"""Full dashboard refresh: load missing tables, then write every result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import customers as c
from marketlens.operators import delivery as d
from marketlens.operators import geo as g
from marketlens.operators import reviews as r
from marketlens.sources.catalog import ingest_tables, qualified, run_concurrently, save_table

# Result tables of the dashboard page, in the order they are written.
DASHBOARD_RESULTS = (
    "customer_count_panel", "delivery_scorecard", "monthly_review_trend",
    "seller_map_markers", "customer_map_markers", "seller_map_bounds", "customer_map_bounds",
)


def dashboard_refresh(spark: SparkSession, source: str, database: str,
                      parallel: int = 4) -> DataFrame:
    """Ingest the core tables into ``database`` if missing, then replace the
    page's result tables there.  Returns ``result, n_rows`` per result table.

    The results read the ingested (bucketed) tables, not the exports, and
    each map's bounds read that map's written marker table, so every result
    is computed from stored data with a short lineage.  Independent results
    are written as concurrent Spark jobs, up to ``parallel`` at a time.
    """
    ingest_tables(spark, source, database, parallel=parallel)

    def t(name: str) -> DataFrame:
        return spark.table(qualified(name, database))

    orders, customers, reviews = t("market_orders"), t("order_customers"), t("order_reviews")
    sellers, geo = t("sellers"), t("geolocation")
    first = {
        "customer_count_panel": lambda: c.customer_count_panel(orders, customers),
        "delivery_scorecard": lambda: d.delivery_scorecard(orders, customers, reviews),
        "monthly_review_trend": lambda: r.monthly_review_trend(orders, customers, reviews),
        "seller_map_markers": lambda: g.seller_map_markers(sellers, geo),
        "customer_map_markers": lambda: g.customer_map_markers(customers, geo),
    }
    then = {
        "seller_map_bounds": lambda: g.bounding_box(t("seller_map_markers")),
        "customer_map_bounds": lambda: g.bounding_box(t("customer_map_markers")),
    }
    for stage in (first, then):
        run_concurrently(
            [lambda name=name, build=build: save_table(build(), name, database)
             for name, build in stage.items()],
            parallel,
        )
    counts = [
        t(name).groupBy().count().select(
            F.lit(name).alias("result"), F.col("count").cast("long").alias("n_rows"))
        for name in DASHBOARD_RESULTS
    ]
    out = counts[0]
    for extra in counts[1:]:
        out = out.unionByName(extra)
    return out
