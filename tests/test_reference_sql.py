"""Every query that has reference SQL equals it, run by DuckDB, on real tables.

The Spark jobs pre-aggregate and weight where the SQL joins row by row, so
agreement checks both the semantics and the rewrites.  ``odd`` holds NULLs,
repeated rows and repeated keys.
"""

import importlib
import os

import pytest

from marketlens.operators.sql import names, reference_sql
from tests.oracle import assert_same_rows, duckdb_rows

PLAN_MODULES = ["delivery", "customers", "geo", "text", "sampling", "catalog", "payments", "sales"]


def job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"marketlens.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, data_root, scale, name):
    root = os.path.join(data_root, scale)
    df = job(name)(spark, root)
    cols, expected = duckdb_rows(root, reference_sql(name))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
