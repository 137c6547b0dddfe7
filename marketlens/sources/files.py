"""Parts of files, read where they are needed instead of reading files whole."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

#: Schemes of paths that Arrow opens itself.
ARROW_SCHEMES = ("", "file", "hdfs", "viewfs", "s3", "s3a", "gs", "gcs", "abfs", "abfss")


def opens_parts(path: str) -> bool:
    """Whether parts of the file at ``path`` can be read."""
    head, colon, _ = path.partition(":/")
    return (head if colon else "") in ARROW_SCHEMES


def plain_path(path: str) -> str:
    """The path without ``file:``, which Spark puts before local ones."""
    return "/" + path[5:].lstrip("/") if path.startswith("file:/") else path


def open_file(path: str) -> pa.NativeFile:
    """The file at a path as Spark names it, to read from any place in it."""
    path = plain_path(path)
    if path.startswith("/"):
        return fs.LocalFileSystem().open_input_file(path)
    system, inside = fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
    return system.open_input_file(inside)
