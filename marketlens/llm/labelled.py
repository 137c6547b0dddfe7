"""Labelled documents for training, apart from those held out for testing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.texts import NOT_SPACE, ngram_hashes, text_blocks, words_of

#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 8_000

#: Tasks that fit on a share of them each.
TRAINING_SHARES = 8


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is one of the fifth that no model learns from.

    A null doc_id counts as the text "null".
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("null"))) % 5 == 0


def training_documents(documents: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``limit`` labelled documents.

    They are the first by a hash of their doc_id, so the choice is the same in
    every run and independent of the text. Of near copies among them mostly one
    stays, as copies tell nothing new. Rows without a label are left out. The
    result is stored, in TRAINING_SHARES partitions.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    sketched = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "label").mapInArrow(_sketch, "sketch long, text string, label int")
    distinct = sketched.groupBy("sketch").agg(F.max(F.struct("text", "label")).alias("row"))
    shares = distinct.repartition(TRAINING_SHARES, "sketch").sortWithinPartitions("sketch")
    return stored(shares.select("sketch", "row.text", "row.label"), f"training-{label}")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least hash of five consecutive words, which near copies mostly share."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            words = words_of(block, NOT_SPACE)
            shingles, first = ngram_hashes(words, 5)
            least = np.full(block.n_texts, np.iinfo(np.uint64).max)
            np.minimum.at(least, words.text, words.hash | np.uint64(1 << 63))
            np.minimum.at(least, words.text[first], shingles >> np.uint64(1))
            part = batch.slice(block.first, block.n_texts)
            yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), *part.columns], ["sketch", "text", "label"])
