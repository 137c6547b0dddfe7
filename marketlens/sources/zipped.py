"""Read CSV members out of ZIP archives.

Archives are listed by Spark, which reads no content for that. Tasks then read the
directories at the archives' ends, and every member becomes a row of its own, so that
an archive with many members is read by many tasks. A member is unpacked in
chunks, and neither it nor its archive is ever held whole.

This needs to read at a place inside a file, which works for paths that Arrow can
open (local and shared folders, HDFS, S3, GCS, Azure). Archives at other paths are
read by Spark, whole and by one task each, up to 2 GB.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import raw_schema
from marketlens.sources.csv import to_schema
from marketlens.sources.files import open_file, opens_parts

def _chunks(archive: zipfile.ZipFile, member: str, columns: list[str], rows: int) -> Iterator[pa.RecordBatch]:
    """The columns of one CSV member as text, ``rows`` lines at a time."""
    with archive.open(member) as lines:
        for chunk in pd.read_csv(lines, dtype=str, keep_default_na=False, na_values=[""], chunksize=rows):
            if missing := [c for c in columns if c not in chunk.columns]:
                raise ValueError(f"{member}: columns missing from header: {missing}")
            text = pa.schema([(c, pa.string()) for c in columns])
            yield pa.RecordBatch.from_pandas(chunk[columns], text, preserve_index=False)


def csv_members(archive: zipfile.ZipFile, suffix: str) -> list[str]:
    return [m.filename for m in archive.infolist() if not m.is_dir() and m.filename.lower().endswith(suffix)]


def zip_members(archives: DataFrame, suffix: str = ".csv") -> DataFrame:
    """(path, member) of every CSV member of ``archives`` (path), each in a partition of its own."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            with zipfile.ZipFile(open_file(path)) as archive:
                members = csv_members(archive, suffix)
            yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(members), pa.string()), "member": pa.array(members, pa.string())})

    found = archives.select("path").repartition(max(1, archives.count())).mapInArrow(listed, "path string, member string")
    # Round-robin dealing spreads the members evenly over as many partitions.
    return found.repartition(max(1, found.count()))


def read_zipped_csv(spark: SparkSession, path: str, table: str,
                    suffix: str = ".csv", chunk_rows: int = 100_000) -> DataFrame:
    """Every CSV member of the ZIP archives under ``path``, in ``table``'s schema.

    The leading unnamed index column is dropped because columns bind by
    header name; empty fields read as NULL.
    """
    columns = raw_schema(table).fieldNames()
    text = ", ".join(f"`{c}` string" for c in columns)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True).load(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, member in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            with zipfile.ZipFile(open_file(name)) as archive:
                yield from _chunks(archive, member, columns, chunk_rows)

    def read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for b in batches for c in b.column("content")):
            with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as archive:
                for member in csv_members(archive, suffix):
                    yield from _chunks(archive, member, columns, chunk_rows)

    if opens_parts(path):
        rows = zip_members(files, suffix).mapInArrow(read, text)
    else:
        rows = files.select("content").mapInArrow(read_whole, text)
    return to_schema(rows, table, null_markers=())
