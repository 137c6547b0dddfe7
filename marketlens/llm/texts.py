"""Texts of Arrow batches as flat byte arrays, with hashes of their words.

A block holds the UTF-8 bytes of several texts one after the other. Words are
found and hashed for all texts of a block at once, and a null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

#: Bytes beyond which a span is hashed by itself.
LONG_SPAN = 1024

_BASE = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Bytes of the texts ``first`` to ``first + len(offsets) - 1`` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order: byte spans, hashes, and the text each one is in."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray

    def counts(self, n_texts: int) -> np.ndarray:
        return np.bincount(self.text, minlength=n_texts)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks of about ``limit`` bytes.

    A block has at least one whole text, however long that is.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        begin = offsets[first]
        yield Block(first, data[begin : offsets[last]], offsets[first : last + 1] - begin)
        first = last


def kinds_of(*classes: Callable[[int], bool]) -> np.ndarray:
    """Kind of each byte: 1 for the first class it is in, 2 for the second, 0 for none."""
    return np.array([next((k for k, c in enumerate(classes, 1) if c(b)), 0) for b in range(256)], np.uint8)


#: Anything but ASCII white space.
NOT_SPACE = kinds_of(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Letters, digits and every character beyond ASCII.
LETTERS_DIGITS = kinds_of(lambda b: b >= 0x80 or chr(b).isalnum())
#: Runs of letters and digits, and runs of other signs, as words of their own.
LETTERS_OR_SIGNS = kinds_of(lambda b: b >= 0x80 or chr(b).isalnum(), lambda b: b > 0x20 and b != 0x7F)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: The first k bytes of a 64-bit value, for k from 0 to 8.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(block: Block, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    """64-bit hash of each byte span; with ``fold``, A-Z count as a-z.

    Spans are taken in steps of eight bytes, all spans at once, and very long
    ones by themselves. Different spans of up to eight bytes and one length
    never have the same hash.
    """
    data = np.zeros(len(block.data) + 8, np.uint8)
    data[:-8] = _LOWER[block.data] if fold else block.data
    eights = np.ndarray(len(block.data) + 1, "<u8", data, strides=(1,))
    length = end - start
    found = mix(length.astype(np.uint64) * np.uint64(_BASE))
    long = np.flatnonzero(length > LONG_SPAN)
    live, at = np.flatnonzero(length <= LONG_SPAN), start
    while len(live):
        left = end[live] - at[live]
        found[live] = mix(found[live] ^ (eights[at[live]] & _FIRST_BYTES[np.minimum(left, 8)]))
        live = live[left > 8]
        at = at + 8
    for k in long.tolist():
        found[k] = int.from_bytes(blake2b(data[start[k] : end[k]], digest_size=8).digest(), "little")
    return found


def words_of(block: Block, kinds: np.ndarray, fold: bool = True) -> Words:
    """Maximal runs of bytes of one kind, never across two texts."""
    kind = kinds[block.data]
    edge = np.ones(len(kind) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[block.offsets] = True
    bounds = np.flatnonzero(edge)
    inside = kind[bounds[:-1]] > 0
    start, end = bounds[:-1][inside], bounds[1:][inside]
    text = np.searchsorted(block.offsets, start, "right") - 1
    return Words(start, end, span_hashes(block, start, end, fold), text)


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words of one text, and the index of its first word."""
    last = len(words.hash) - n + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.text[:last] == words.text[n - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words.hash[first + k]
    return mix(total), first


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The integers of each range [start, start + length), one after the other."""
    ends = np.cumsum(length)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(start - (ends - length), length)


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array], keep: Iterable[str]) -> pa.RecordBatch:
    """``keep`` columns of the batch, then the new ones."""
    arrays = {name: batch.column(name) for name in keep} | columns
    return pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))
