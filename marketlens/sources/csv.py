"""Read marketplace exports written as CSV.

The exports have a header row whose first name is blank: the first column
holds the exporter's row number and is dropped.  Fields are quoted with
``"`` and inner quotes doubled; review messages contain quoted CR and LF.
Columns bind by header name, every value is read as text and then converted
to the table's fixed schema, failing the read on a value that does not
parse.  An unquoted empty field and the markers ``NA``, ``NaN``, ``null``,
``NULL`` and ``N/A`` read as NULL; a quoted empty field stays an empty
string.

A multi-line CSV file cannot be split, so each file is one task: convert
such exports to Parquet once and read the Parquet afterwards.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.types import strict_cast
from marketlens.schemas import raw_schema
from marketlens.sources.files import open_file, opens_parts

# Text that the exports use for a missing value.
NULL_MARKERS = ("NA", "NaN", "null", "NULL", "N/A")

# Never found in the data; makes the parser return NULL for unquoted empty
# fields only, so that a quoted empty field can stay an empty string.
_UNQUOTED_EMPTY = "\u0000"


def read_csv_text(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """The CSV files at ``path`` as text columns named by their header."""
    return (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose header name was blank (the exporter's row number)."""
    blank = [c for c in df.columns if c.strip() == "" or (c.startswith("_c") and c[2:].isdigit())]
    return df.drop(*blank)


def to_schema(text: DataFrame, table: str, null_markers=NULL_MARKERS) -> DataFrame:
    """Bind text columns to ``table``'s fixed schema by name, strictly typed."""
    missing = [f.name for f in raw_schema(table) if f.name not in text.columns]
    if missing:
        raise ValueError(f"{table}: columns missing from the file header: {missing}")
    out = []
    for f in raw_schema(table):
        c = F.col(f"`{f.name}`")
        if null_markers:
            c = F.when(c.isin(list(null_markers)), F.lit(None)).otherwise(c)
        out.append(strict_cast(c, f.name, f.dataType).alias(f.name))
    return text.select(out)


def read_csv(spark: SparkSession, path: str, table: str, multi_line: bool | None = None) -> DataFrame:
    """Read CSV exports of ``table`` into its fixed schema.

    Files can order their columns differently: those with the same header are
    read together.  Only reviews have line breaks inside fields, so by default
    only their files are read whole by a task each.
    """
    if multi_line is None:
        multi_line = table == "order_reviews"
    parts = [to_schema(drop_index_columns(read_csv_text(spark, files, multi_line)), table) for files in _by_header(spark, path)]
    return reduce(DataFrame.unionByName, parts)


def _by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, grouped by their first line.

    Spark lists the files, and tasks read no more of each than that line. Where
    parts of files can't be read, the lines come from reading all of the text.
    """
    if opens_parts(path):
        files = spark.read.format("binaryFile").load(path).select("path")
        headers = files.mapInArrow(_first_lines, "file string, header string")
    else:
        lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row"), "value")
        headers = lines.groupBy("file").agg(F.min_by("value", "row").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [[unquote(f) for f in g.files] for g in groups] or [[path]]


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, lines = batch.column("path").to_pylist(), []
        for path in paths:
            with open_file(path) as file:
                lines.append(io.BufferedReader(file).readline().decode().rstrip("\r\n"))
        yield pa.RecordBatch.from_pydict({"file": pa.array(paths, pa.string()), "header": pa.array(lines, pa.string())})


def csv_exports(pattern: str = "{table}.csv", zipped: dict[str, str] | None = None,
                multi_line: bool | None = None):
    """A table reader for :func:`marketlens.sources.catalog.ingest_tables`
    over CSV exports.

    ``pattern`` names each table's files under the export folder (a file, a
    folder or a glob; ``{table}`` is replaced).  Tables listed in ``zipped``
    are read from the ZIP archives its pattern names instead.
    """
    zipped = dict(zipped or {})

    def read(spark: SparkSession, root: str, table: str) -> DataFrame:
        base = root.rstrip("/")
        if table in zipped:
            from marketlens.sources.zipped import read_zipped_csv

            return read_zipped_csv(spark, f"{base}/{zipped[table].format(table=table)}", table)
        return read_csv(spark, f"{base}/{pattern.format(table=table)}", table, multi_line)

    return read
