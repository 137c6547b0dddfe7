"""References between the marketplace tables, and the rows that point nowhere."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.catalog import run_concurrently, save_table


class Reference(NamedTuple):
    table: str
    column: str
    target: str
    target_column: str


REFERENCES = (
    Reference("market_orders", "customer_id", "order_customers", "customer_id"),
    Reference("order_reviews", "order_id", "market_orders", "order_id"),
    Reference("order_items", "order_id", "market_orders", "order_id"),
    Reference("order_payments", "order_id", "market_orders", "order_id"),
    Reference("order_items", "product_id", "products", "product_id"),
    Reference("order_items", "seller_id", "sellers", "seller_id"),
    Reference("products", "product_category_name", "category_names", "product_category_name"),
    Reference("order_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    Reference("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def unmatched(source: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Rows of ``source``, repeats kept, whose value in ``column`` no ``target`` row has; NULL is no value."""
    known = target.select(F.col(target_column).alias("known value")).distinct()
    return source.where(F.col(column).isNotNull()).join(known, F.col(column) == F.col("known value"), "left_anti")


def audit_references(tables: Mapping[str, DataFrame], database: str | None = None, parallel: int = 4) -> DataFrame:
    """Check all ``REFERENCES`` between the raw ``tables``, and set aside rows that point nowhere.

    Those go to one table per reference, ``unmatched_<table>_<column>`` in
    ``database``, replacing what an earlier audit found.  Returns a row per
    reference: all source rows, those with NULL and those without a match.
    """
    def quarantine(ref: Reference) -> DataFrame:
        found = unmatched(tables[ref.table], ref.column, tables[ref.target], ref.target_column)
        aside[ref] = save_table(found, f"unmatched_{ref.table}_{ref.column}", database)

    aside: dict[Reference, DataFrame] = {}
    run_concurrently([lambda ref=ref: quarantine(ref) for ref in REFERENCES], parallel)
    counts = []
    for ref in REFERENCES:
        name = [F.lit(ref.table).alias("source_table"), F.lit(ref.column).alias("source_column")]
        null = F.count_if(F.col(ref.column).isNull())
        none = F.lit(0).cast("long")
        counts.append(tables[ref.table].agg(F.count("*").alias("rows"), null.alias("null"), none.alias("unmatched")).select(*name, "*"))
        counts.append(aside[ref].agg(none.alias("rows"), none.alias("null"), F.count("*").alias("unmatched")).select(*name, "*"))
    return reduce(DataFrame.unionByName, counts).groupBy("source_table", "source_column").agg(
        F.sum("rows").alias("nb_rows"), F.sum("null").alias("nb_null"), F.sum("unmatched").alias("nb_unmatched")
    )
