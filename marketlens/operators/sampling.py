"""Seeded previews of a table.

Rows are ordered by a seeded 64-bit hash of their columns (then by the
columns themselves, so equal hashes still give one order) and the first
``n`` are kept.  Spark plans this as a per-partition top-n merged on one
task: only ``n`` rows per partition move, and the same seed picks the same
rows.  Exact repeats of a row are interchangeable, so a repeated row can be
picked as often as it occurs and never more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int = 100, seed: int = 42,
                hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement."""
    cols = list(hash_cols or df.columns)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.orderBy(h, *[F.asc_nulls_first(c) for c in df.columns]).limit(n)


def table_preview(df: DataFrame, keys: Sequence[str], n: int = 100, seed: int = 42) -> DataFrame:
    """A seeded sample put back in ascending ``keys`` order, numbered by ``seq``."""
    sample = sample_rows(df, n, seed, hash_cols=keys)
    order = [F.asc_nulls_first(k) for k in keys]
    return sample.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
                         *df.columns)


def keyless_preview(df: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Preview of a table without a key: all columns are hashed and sorted on."""
    sample = sample_rows(df, n, seed)
    order = [F.asc_nulls_first(c) for c in df.columns]
    return sample.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
                         *df.columns)
