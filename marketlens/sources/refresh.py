"""Bring named tables up to date with new exports, writing only those that changed.

A table's fingerprint adds up hashes of its rows, so it doesn't depend on their
order. Where the fingerprints of the loaded table and its export are equal, the table
stays as it is. Otherwise the rows are compared, counted and written anew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.catalog import qualified, run_concurrently, save_table, table_exists


def fingerprint(table: DataFrame) -> tuple[int, ...]:
    """Number of rows and two sums of row hashes: equal for equal tables in any order."""
    columns = [F.col(f"`{c}`") for c in table.columns]
    # Hashes leave nulls out, so where they are is hashed too.
    nulls = F.concat(F.lit(""), *(F.when(c.isNull(), "1").otherwise("0") for c in columns))

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)"))

    return tuple(int(x or 0) for x in table.agg(F.count("*"), total(1), total(2)).first())


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows only ``after`` has, and how many only ``before``, repeats counted."""
    columns = after.columns
    both = after.withColumn("in both", F.lit(1)).unionByName(before.select(columns).withColumn("in both", F.lit(-1)))
    more = both.groupBy(*(F.col(f"`{c}`") for c in columns)).agg(F.sum("in both").alias("more")).select("more")
    added, removed = more.agg(F.sum(F.greatest("more", F.lit(0))), F.sum(F.greatest(-F.col("more"), F.lit(0)))).first()
    return added or 0, removed or 0


def refresh_changed_tables(spark: SparkSession, exports: Mapping[str, DataFrame], database: str, parallel: int = 4) -> DataFrame:
    """Make each table of ``database`` equal its export, and report what changed.

    Columns: table, n_before, n_after, n_added, n_removed and rewritten. An altered
    row counts as removed and added. Unchanged tables' files aren't touched, and
    readers find a changed table either as it was or as it is now. A table
    that isn't loaded yet, or has other columns than its export, is loaded whole.
    """
    report = {}

    def refresh(name: str, export: DataFrame) -> None:
        new = fingerprint(export)
        loaded = spark.table(qualified(name, database)) if table_exists(spark, name, database) else None
        old = fingerprint(loaded.select(export.columns)) if loaded is not None and set(loaded.columns) == set(export.columns) else None
        n_before = loaded.count() if loaded is not None else 0
        added, removed = (0, 0) if new == old else row_changes(loaded, export) if old else (new[0], n_before)
        if new != old:
            save_table(export, name, database)
        report[name] = (name, n_before, new[0], added, removed, new != old)

    run_concurrently([lambda n=n, e=e: refresh(n, e) for n, e in exports.items()], parallel)
    columns = "table string, n_before long, n_after long, n_added long, n_removed long, rewritten boolean"
    return spark.createDataFrame([report[name] for name in exports], columns)
