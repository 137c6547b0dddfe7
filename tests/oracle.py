"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "market_orders", "order_customers", "order_reviews", "order_items", "order_payments",
    "products", "sellers", "geolocation", "category_names",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, oracle_rows, digits: int = 9) -> None:
    """Multiset equality, doubles compared after rounding to ``digits``."""
    a, b = normalized(spark_rows, digits), normalized(oracle_rows, digits)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_oracle = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(b.values())}; "
            f"only in Spark {only_spark}; only in oracle {only_oracle}"
        )
