"""Lines that many documents repeat, such as menus, notices and licences.

Two Bloom filters tell which lines can have been seen twice, so that all others stay
where they are. One filter holds the lines seen once and the other those seen again.
Tasks build both for their own documents and send the places that they set; together
they make one filter of suspected repeats. Only digests of suspected lines are then
shuffled, counted exactly, and given the document that keeps them. A filter that is
too small for its lines suspects more of them and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.texts import NOT_SPACE, Block, mix, span_hashes, text_blocks

#: A line counts as repeated if it has so many characters and so many documents have it.
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5

#: Bits of a filter: eight for each line there can be, and never more than 64 MB.
LINE_BITS = 8
MOST_BITS = 1 << 29

#: Bits of a filter that are merged together.
PART_BITS = 1 << 20

#: Places that a task gathers before it sends them.
GATHERED = 1 << 23


class Lines(NamedTuple):
    """Lines of a block's texts: byte spans with and without white space at the ends, texts, and which are long."""

    start: np.ndarray
    end: np.ndarray
    key_start: np.ndarray
    key_end: np.ndarray
    text: np.ndarray
    long: np.ndarray


def lines_of(block: Block, least: int = LEAST_LENGTH) -> Lines:
    """Every text is cut at its line feeds; an empty text is one empty line."""
    data = block.data
    feeds = np.flatnonzero(data == ord("\n"))
    start = np.sort(np.concatenate([block.offsets[:-1], feeds + 1]))
    text = np.sort(np.concatenate([np.arange(block.n_texts), np.searchsorted(block.offsets, feeds, "right") - 1]))
    end = np.append(start[1:] - 1, len(data))
    last = np.append(text[1:] != text[:-1], True)
    end[last] = block.offsets[text[last] + 1]
    signs = np.flatnonzero(NOT_SPACE[data])
    first, after = np.searchsorted(signs, start), np.searchsorted(signs, end)
    key_start, key_end = start.copy(), start.copy()
    some = after > first
    key_start[some], key_end[some] = signs[first[some]], signs[after[some] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return Lines(start, end, key_start, key_end, text, np.flatnonzero(characters[key_end] - characters[key_start] >= least))


def _places(block: Block, lines: Lines, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The long lines of a block, each once for a text, and their two places in a filter."""
    hashes = span_hashes(block, lines.key_start[lines.long], lines.key_end[lines.long], fold=True)
    _, once = np.unique(mix(hashes) ^ mix(lines.text[lines.long].astype(np.uint64)), return_index=True)
    both = np.stack([hashes[once], mix(hashes[once] + np.uint64(1))], axis=1) % np.uint64(bits)
    return lines.long[once], both.astype(np.int64)


def _suspected(documents: DataFrame, least: int) -> np.ndarray:
    """The filter of lines that can have been seen twice, as packed bits."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(PART_BITS, 1 << (LINE_BITS * size // (least + 1)).bit_length()))

    def sent(gathered: list[np.ndarray]) -> pa.RecordBatch:
        places, counts = np.unique(np.concatenate(gathered), return_counts=True)
        bounds = np.searchsorted(places, np.arange(0, bits + 1, PART_BITS)).tolist()
        rows = []
        for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            within = (places[a:b] - part * PART_BITS).astype("<i4")
            if b > a:
                rows.append({"part": part, "once": within.tobytes(), "again": within[counts[a:b] > 1].tobytes()})
        return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("once", pa.binary()), ("again", pa.binary())]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                gathered.append(_places(block, lines_of(block, least), bits)[1].ravel())
                n += len(gathered[-1])
                if n >= GATHERED:
                    yield sent(gathered)
                    gathered, n = [], 0
        if n:
            yield sent(gathered)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of their part; only one part's filters are in memory."""
        part, once, again = None, np.zeros(PART_BITS, bool), np.zeros(PART_BITS, bool)

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(again, bitorder="little").tobytes()])], ["part", "bits"])

        for batch in batches:
            for row_part, *places in zip(*(c.to_pylist() for c in batch.columns)):
                if row_part != part:
                    if part is not None:
                        yield merged()
                    part, once[:], again[:] = row_part, False, False
                seen, repeated = (np.frombuffer(p, "<i4") for p in places)
                again[seen[once[seen]]] = True
                again[repeated] = True
                once[seen] = True
        if part is not None:
            yield merged()

    sets = documents.select("text").mapInArrow(build, "part int, once binary, again binary")
    parts = sets.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary")
    found = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        found[row.part * PART_BITS // 8 : (row.part + 1) * PART_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def _digests(block: Block, lines: Lines, which: np.ndarray) -> list[bytes]:
    """128-bit digest of the lines without white space at the ends and with A-Z as a-z."""
    data = block.data.tobytes().lower()
    return [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(lines.key_start[which].tolist(), lines.key_end[which].tolist())]


def repeated_lines(documents: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, lines): the lines that a document has to drop, as digests.

    A line is repeated if it has ``least_length`` characters without the white
    space at its ends, and ``least_documents`` rows of ``documents`` have it, where
    A-Z count as a-z. The largest doc_id keeps it; a row without a doc_id only
    does so where no row has one.
    """
    documents = documents.select("doc_id", "text")
    filter_bits = _suspected(documents, least_length)
    shared = documents.sparkSession.sparkContext.broadcast(filter_bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                lines = lines_of(block, least_length)
                which, places = _places(block, lines, 8 * len(bits))
                which = which[((bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=1)]
                ids = batch.column("doc_id").take(pa.array(block.first + lines.text[which]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(_digests(block, lines, which), pa.binary())], ["doc_id", "line"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = stored(documents.mapInArrow(suspects, f"doc_id {kind}, line binary"), "suspected-lines")
    repeated = found.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_documents)
    dropped = found.join(stored(repeated.drop("n"), "repeated-lines"), "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return stored(dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "dropped-lines")


def drop_repeated_lines(documents: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) without the lines that other documents keep.

    Columns: doc_id, text, n_lines (before) and n_dropped; others are not read.
    See :func:`repeated_lines` for what counts as repeated. Lines end at line feeds
    only, and those left are joined by them. A null or empty text is one empty
    line. Rows that share a doc_id drop and keep the same lines.
    """
    documents = documents.select("doc_id", "text")
    # A merge join moves the texts once at every size; how many lines repeat doesn't change the plan.
    dropped = repeated_lines(documents, least_length, least_documents).withColumnRenamed("doc_id", "dropping").hint("merge")
    marked = documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropping")), "left").drop("dropping")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                lines = lines_of(block, least_length)
                part = batch.slice(block.first, block.n_texts)
                unwanted = [frozenset(x or ()) for x in part.column("lines").to_pylist()]
                some = np.array([bool(x) for x in unwanted])
                long = lines.long[some[lines.text[lines.long]]]
                out = [d in unwanted[t] for d, t in zip(_digests(block, lines, long), lines.text[long].tolist())]
                gone = long[np.array(out, bool)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(_without(block, lines, gone), pa.string()),
                        pa.array(np.bincount(lines.text, minlength=block.n_texts)),
                        pa.array(np.bincount(lines.text[gone], minlength=block.n_texts)),
                    ],
                    ["doc_id", "text", "n_lines", "n_dropped"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(drop, f"doc_id {kind}, text string, n_lines long, n_dropped long")


def _without(block: Block, lines: Lines, gone: np.ndarray) -> list[str]:
    """The block's texts without some of their lines."""
    data = block.data.tobytes()
    bounds = block.offsets.tolist()
    texts = [data[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:])]
    stays = np.ones(len(lines.text), bool)
    stays[gone] = False
    first = np.searchsorted(lines.text, np.arange(block.n_texts + 1))
    for t in np.unique(lines.text[gone]).tolist():
        kept = np.arange(first[t], first[t + 1])[stays[first[t] : first[t + 1]]]
        texts[t] = b"\n".join(data[a:b] for a, b in zip(lines.start[kept].tolist(), lines.end[kept].tolist())).decode()
    return texts
