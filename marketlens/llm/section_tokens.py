"""How many tokens each section of a document takes.

A document is encoded once, whole, since its parts by themselves would give other
tokens. The tokens' byte spans are then matched with the spans of the sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.texts import Block, text_blocks, with_columns
from marketlens.llm.tokens import chunk_encoder

#: Which byte of a token decides on its section, by rule.
RULES = {"first": lambda start, end: start, "middle": lambda start, end: (start + end - 1) // 2, "last": lambda start, end: end - 1}


def line_starts(block: Block) -> np.ndarray:
    """Sections are lines; a line's end belongs to the line."""
    begins = np.zeros(len(block.data) + 1, bool)
    begins[1:] = block.data == ord("\n")
    begins[block.offsets] = True
    return np.flatnonzero(begins[:-1])


def section_tokens(documents: DataFrame, tokenizer: str, keep: list[str], rule: str = "first", sections=line_starts) -> DataFrame:
    """The ``keep`` columns of ``documents``, n_tokens and tokens_by_section.

    ``sections`` gives the start of every section of a block of texts; the
    default takes lines. A token over a boundary counts whole for the section
    with its first, middle or last byte, as ``rule`` says, so the sections'
    counts always add up to n_tokens. A null or empty text has no sections.
    """
    deciding = RULES[rule]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        try:
            for batch in batches:
                for block in text_blocks(batch.column("text")):
                    ids, bounds = encoder.encode(block)
                    end = np.cumsum(encoder.lengths[ids])
                    starts = sections(block)
                    section = np.searchsorted(starts, deciding(end - encoder.lengths[ids], end), "right") - 1
                    tokens = np.bincount(section, minlength=len(starts)).astype(np.int32)
                    by_text = np.searchsorted(starts, block.offsets).astype(np.int32)
                    yield with_columns(
                        batch.slice(block.first, block.n_texts),
                        {"n_tokens": pa.array(np.diff(bounds), pa.int64()), "tokens_by_section": pa.ListArray.from_arrays(by_text, tokens)},
                        keep,
                    )
        finally:
            encoder.forget()

    fields = [documents.schema[c] for c in keep]
    counts = T.ArrayType(T.IntegerType())
    schema = T.StructType([*fields, T.StructField("n_tokens", T.LongType()), T.StructField("tokens_by_section", counts)])
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(count, schema)
