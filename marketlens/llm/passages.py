"""Finding and removing benchmark passages in documents.

A passage is a window of consecutive words of a benchmark item. Every task builds
an index of its own documents (a shard) and searches all windows in it at once, so
documents are read once and never shuffled. The index is an FM-index: the words
that come before the sorted suffixes of the shard, in a wavelet matrix that counts
a word's occurrences before any position, and every few suffixes' positions.

Tasks hold a bounded part of the windows. A benchmark with more is searched part after
part, each time over the documents and what was found in them so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.storage import stored
from marketlens.llm.texts import LETTERS_DIGITS, Words, ngram_hashes, ranges, text_blocks, words_of

WINDOW_WORDS = 10

#: Windows searched in one pass over a shard; more are searched in further passes.
PASS_WINDOWS = 200_000

#: Passes whose windows every task holds at a time; for more, documents are read again.
HELD_PASSES = 5

#: One in so many suffixes keeps its position.
SAMPLING = 8


class Index:
    """FM-index of a sequence of symbols from 1 to ``largest``, in runs that each follow a 0.

    No match goes over a 0, and the sequence ends with one.
    """

    def __init__(self, symbols: np.ndarray, largest: int):
        self.n = len(symbols)
        order = _suffix_order(symbols)
        before = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.levels = []
        for bit in reversed(range(largest.bit_length())):
            ones = (before >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])))
            before = np.concatenate([before[ones == 0], before[ones == 1]])
        self.before = symbols[order - 1]
        known = (order % SAMPLING == 0) | (self.before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(known)])
        self.position = order[known]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol comes before the suffixes up to ``end``."""
        start = np.zeros_like(end)
        for bit, ones in self.levels:
            zeros = self.n - ones[-1]
            up = (symbol >> bit) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each pattern, from its last symbol back."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n)
        for k in reversed(range(patterns.shape[1])):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = patterns[live, k]
            low[live] = self.smaller[symbol] + self.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(high - low, 0)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back to one whose position is kept."""
        found, steps = np.empty(len(suffix), np.int64), 0
        at, of = suffix, np.arange(len(suffix))
        while len(at):
            known = self.sampled[at + 1] > self.sampled[at]
            found[of[known]] = self.position[self.sampled[at[known]]] + steps
            at, of = at[~known], of[~known]
            symbol = self.before[at]
            at, steps = self.smaller[symbol] + self.rank(symbol, at), steps + 1
        return found


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, doubling the compared length until all differ.

    Every 0 is smaller than the zeros after it, so that suffixes differ there at the latest.
    """
    zeros = symbols == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, symbols + zeros.sum())
    step = 1
    while True:
        key = rank * (2 * len(rank) + int(symbols.max(initial=0)))
        key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        if new[-1] == len(rank) - 1:
            return order
        rank = np.empty_like(rank)
        rank[order] = new
        step *= 2


class Windows(NamedTuple):
    """Distinct windows of benchmark items, as places in a sorted vocabulary."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each item's distinct windows: item_id, name (a hash), words (their hashes)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = words_of(block, LETTERS_DIGITS)
                counts = words.counts(block.n_texts)
                _, first = ngram_hashes(words, size)
                short = np.flatnonzero((counts > 0) & (counts < size))
                first = np.concatenate([first, np.searchsorted(words.text, short)])
                length = np.minimum(counts[words.text[first]], size)
                parts = [words.hash[a : a + n].tobytes() for a, n in zip(first.tolist(), length.tolist())]
                item = batch.column("item_id").slice(block.first, block.n_texts).take(pa.array(words.text[first]))
                yield pa.RecordBatch.from_arrays([item, pa.array(parts, pa.binary())], ["item_id", "words"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, words binary").distinct()


def _window_passes(benchmark: DataFrame, size: int) -> Iterator[Windows]:
    """The benchmark's windows in parts of about PASS_WINDOWS."""
    windows = stored(_windows(benchmark, size), "benchmark-windows")
    parts = 1 + windows.count() // PASS_WINDOWS
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part).toPandas()
        hashes = [np.frombuffer(w, np.uint64) for w in rows["words"]]
        if not hashes:
            continue
        lengths = np.array([len(h) for h in hashes])
        vocabulary, place = np.unique(np.concatenate(hashes), return_inverse=True)
        words = np.zeros((len(hashes), size), np.int64)
        words[np.repeat(np.arange(len(hashes)), lengths), ranges(np.zeros_like(lengths), lengths)] = place + 1
        yield Windows(vocabulary, words, lengths, rows["item_id"].to_numpy(object))


def _occurrences(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First word of every occurrence of a window, and which window it is."""
    place = np.minimum(np.searchsorted(windows.vocabulary, words.hash), len(windows.vocabulary) - 1)
    known = np.flatnonzero(windows.vocabulary[place] == words.hash)
    if not len(known):
        return known, known
    begins = np.ones(len(known) + 1, bool)
    begins[1:-1] = (np.diff(known) > 1) | (np.diff(words.text[known]) > 0)
    run = np.flatnonzero(begins)
    length = np.diff(run)
    long = length >= windows.lengths.min()
    kept = known[ranges(run[:-1][long], length[long])]
    if not len(kept):
        return kept, kept
    at = np.arange(len(kept)) + np.repeat(np.arange(long.sum()), length[long]) + 1
    symbols = np.zeros(at[-1] + 2, np.int64)
    symbols[at] = place[kept] + 1
    index = Index(symbols, len(windows.vocabulary))
    low, count = index.search(windows.words, windows.lengths)
    word = np.zeros(len(symbols), np.int64)
    word[at] = kept
    return word[index.locate(ranges(low, count))], np.repeat(np.arange(len(count)), count)


def mark_passages(documents: DataFrame, benchmark: DataFrame, keep: list[str], size: int = WINDOW_WORDS) -> DataFrame:
    """The ``keep`` columns of ``documents`` and what their texts share with benchmark items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z. A window is ``size`` consecutive words of an item; an item with fewer
    is one window. New columns: n_words, n_hit (words inside any occurrence of
    a window), item_ids (of items with occurring windows, in order, each once)
    and clean_text (the text without its hit words and what stands between
    them). Null and empty texts have no words. Items without an id take words
    out too, but can't be listed.
    """
    nothing = {"hit": F.lit(None).cast("binary"), "found": F.array().cast("array<string>")}
    marked = documents.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), "text", *(c.alias(n) for n, c in nothing.items()))
    parts = batched(_window_passes(benchmark.select("item_id", "text"), size), HELD_PASSES)
    held = None
    for passes in chain([next(parts, ())], parts):
        if held is not None:
            marked = stored(marked.select("kept", "text", "hit", "found"), "marked-words")
            held.destroy()
        held = documents.sparkSession.sparkContext.broadcast(passes)
        marked = _searched(marked, held)
    return marked.select("kept.*", "n_words", "n_hit", F.col("found").alias("item_ids"), "clean_text")


def _searched(marked: DataFrame, passes: Broadcast) -> DataFrame:
    """Add the occurrences of some windows to ``marked`` (kept, text, hit, found).

    ``hit`` has a bit for every word of the text; null stands for none hit yet.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = batch.slice(block.first, block.n_texts)
                words = words_of(block, LETTERS_DIGITS)
                counts = words.counts(block.n_texts)
                bounds = np.concatenate([[0], np.cumsum(counts)]).tolist()
                hit, items = _hits(words, rows.column("found").to_pylist(), passes.value)
                for k, bits in enumerate(rows.column("hit").to_pylist()):
                    if bits:
                        hit[bounds[k] : bounds[k + 1]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=int(counts[k])).astype(bool)
                columns = {
                    "kept": rows.column("kept"),
                    "text": rows.column("text"),
                    "hit": pa.array([np.packbits(hit[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    "found": pa.array(items, pa.list_(pa.string())),
                    "n_words": pa.array(counts, pa.int64()),
                    "n_hit": pa.array(np.bincount(words.text[hit], minlength=block.n_texts), pa.int64()),
                    "clean_text": pa.array(_without(block.data, block.offsets, _merged(words, hit)), pa.string()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = marked.select("kept", "text", "hit", "found")
    schema = T.StructType([*rows.schema, *T._parse_datatype_string("n_words long, n_hit long, clean_text string")])
    return rows.mapInArrow(search, schema)


def _hits(words: Words, found: list[list[str]], passes: tuple[Windows, ...]) -> tuple[np.ndarray, list[list[str]]]:
    """Whether each word is inside an occurrence, and every text's items with those ``found`` before."""
    depth = np.zeros(len(words.hash) + 1, np.int64)
    items = [set(x) for x in found]
    for windows in passes:
        first, window = _occurrences(words, windows)
        np.add.at(depth, first, 1)
        np.add.at(depth, first + windows.lengths[window], -1)
        for text, item in set(zip(words.text[first].tolist(), windows.items[window])):
            if item is not None:
                items[text].add(item)
    return np.cumsum(depth[:-1]) > 0, [sorted(x) for x in items]


def _merged(words: Words, hit: np.ndarray) -> np.ndarray:
    """Byte spans of runs of hit words of one text."""
    at = np.flatnonzero(hit)
    if not len(at):
        return np.zeros((0, 2), np.int64)
    new = np.flatnonzero((np.diff(at) > 1) | (np.diff(words.text[at]) > 0)) + 1
    return np.stack([words.start[at[np.concatenate([[0], new])]], words.end[at[np.concatenate([new - 1, [len(at) - 1]])]]], axis=1)


def _without(data: np.ndarray, offsets: np.ndarray, spans: np.ndarray) -> list[str]:
    """The texts without the byte spans."""
    stays = np.ones(len(data), bool)
    stays[ranges(spans[:, 0], spans[:, 1] - spans[:, 0])] = False
    left = data[stays].tobytes()
    bounds = np.concatenate([[0], np.cumsum(stays)])[offsets].tolist()
    return [left[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:])]
