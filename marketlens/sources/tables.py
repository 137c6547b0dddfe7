"""Read the marketplace's raw Parquet exports with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.types import strict_cast
from marketlens.schemas import raw_schema


def table_path(root: str, table: str) -> str:
    """Location of ``table`` under a folder of ``<table>.parquet`` exports."""
    return f"{root.rstrip('/')}/{table}.parquet"


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the fixed columns of ``table`` by name, in their types.

    Binding by name keeps a reordered or widened export readable; columns
    that the schema does not know are dropped.  A column stored in another
    type is converted strictly: a value that does not parse fails the read.
    """
    types = dict(df.dtypes)
    cols = []
    for f in raw_schema(table):
        if f.name not in types:
            raise ValueError(f"{table}: column {f.name} is missing")
        c = F.col(f.name)
        if types[f.name] != f.dataType.simpleString():
            c = strict_cast(c, f.name, f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The raw export of ``table`` under ``root``, in its fixed schema."""
    return enforce_schema(spark.read.parquet(table_path(root, table)), table)
