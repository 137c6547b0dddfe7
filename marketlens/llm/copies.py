"""Exact copies of texts, found without gathering a group of copies in one task.

Copies are combined in three steps. Every task first combines its own rows, so
that a text leaves it once. What the tasks found is then merged in ``SALTS``
shares, and the shares' winners last. Each step groups by the digest and the
full text, so that texts count as copies only when they are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares in which the tasks' finds are merged before the last step.
SALTS = 16


def _combined(texts: DataFrame, row: Column) -> DataFrame:
    """One row for each distinct ``text``: its digest, greatest ``row`` and number of rows."""
    shares = (
        texts.select("text", F.sha2("text", 256).alias("digest"), row.alias("row"))
        .withColumn("share", F.spark_partition_id() % SALTS)
        .groupBy("digest", "text", "share")
        .agg(F.max("row").alias("row"), F.count("*").alias("size"))
    )
    return shares.groupBy("digest", "text").agg(F.max("row").alias("row"), F.sum("size").alias("size"))


def copy_groups(documents: DataFrame) -> DataFrame:
    """For every row of ``documents`` (doc_id, text): which of its copies stays.

    Columns: doc_id, keep_id (the largest doc_id of the equal texts),
    group_size, kept and text_sha256. A null text is an empty one. A null
    doc_id never stays beside another; rows that repeat both doc_id and text
    are one document listed more than once and share its ``kept``.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = _combined(texts, F.col("doc_id")).select(
        F.col("digest").alias("text_sha256"), F.col("row").alias("keep_id"), F.col("size").alias("group_size")
    )
    return (
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each text: that of the largest doc_id.

    All columns are kept. Of rows that also share the doc_id, the one with the
    greatest other values stays. Null and empty texts are copies of each other.
    """
    rest = [c for c in documents.columns if c not in ("doc_id", "text")]
    others = [F.struct(*(F.col(f"`{c}`") for c in rest)).alias("others")] if rest else []
    row = F.struct("doc_id", F.col("text").isNotNull().alias("has_text"), *others)
    texts = documents.withColumn("text", F.coalesce("text", F.lit(""))).select("text", row.alias("row"))
    stays = _combined(texts, F.col("row"))
    columns = {c: F.col("row.others").getField(c) for c in rest} | {"doc_id": F.col("row.doc_id"), "text": F.when(F.col("row.has_text"), F.col("text"))}
    return stays.select(*(columns[c].alias(c) for c in documents.columns))
