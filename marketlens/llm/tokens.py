"""Byte-level BPE at corpus scale: texts to token ids and back, exactly.

A rolling hash of the last bytes says where texts are cut, so the same passage gives
the same chunks in every document. Each distinct chunk is encoded once and then reused.
Cuts can fall inside a word, where the chunks' tokens differ from the whole text's.
Every join is therefore repaired: what lies between the nearest places where a token
is certain to begin is encoded again as one. The span grows over as many chunks as it
takes, and from its ends on both encodings agree. The ids are those of encoding every
text by itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.texts import NOT_SPACE, Block, mix, ranges, span_hashes, text_blocks, with_columns

#: Bytes of a chunk on average.
CHUNK_BYTES = 512

#: Tokens of distinct chunks, and of words, that a task remembers before it starts anew.
KNOWN_TOKENS = 2_000_000

#: White space beyond ASCII, of which a run can continue over a cut.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Vocabulary:
    """The bytes of every token of a tokenizer file."""

    def __init__(self, path: str):
        tokenizer = _tokenizer(path)
        letters, added = _byte_letters(), tokenizer.get_added_tokens_decoder()
        words = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
        for word, i in tokenizer.get_vocab(with_added_tokens=True).items():
            words[i] = word.encode() if i in added else bytes(letters[c] for c in word)
        self.lengths = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(words), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids."""
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])]


class Known:
    """Ids of the spans met so far, by the spans' hashes."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, length: np.ndarray, ids: np.ndarray) -> None:
        """Add new hashes, in ascending order, with their ids one after the other."""
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.start = np.insert(self.start, place, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, place, length)
        self.ids = np.concatenate([self.ids, ids])

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes are new."""
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each span, and all ids."""
        at = np.searchsorted(self.hashes, hashes)
        return self.length[at], self.ids[ranges(self.start[at], self.length[at])]


class ChunkEncoder(Vocabulary):
    """A tokenizer file with the ids of the chunks and words met so far."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer = _tokenizer(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        """Release the ids; a task does so when it ends."""
        self.chunks, self.words = Known(), Known()

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, block: Block, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids, and all ids, of spans without a certain start inside.

        New ones that begin with white space and end with a word keep their tokens
        side by side, so those are encoded as one text.
        """
        if len(self.words.ids) > KNOWN_TOKENS:
            self.words = Known()
        hashes = span_hashes(block, start, end, fold=False)
        distinct, first = np.unique(hashes, return_index=True)
        new = self.words.lacks(distinct)
        if new.any():
            data, a, b = block.data.tobytes(), start[first[new]], end[first[new]]
            beside = (NOT_SPACE[block.data[a]] == 0) & _after_word(block.data, b)
            order = np.concatenate([np.flatnonzero(~beside), np.flatnonzero(beside)])
            spans = [data[i:j] for i, j in zip(a[order].tolist(), b[order].tolist())]
            alone = int((~beside).sum())
            ids = np.concatenate(self.encode_texts([s.decode() for s in [*spans[:alone], b"".join(spans[alone:])]]))
            firsts = np.searchsorted(np.cumsum(self.lengths[ids]), np.concatenate([[0], np.cumsum((b - a)[order])]), "right")
            begin, length = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
            begin[order], length[order] = firsts[:-1], np.diff(firsts)
            self.words.learn(distinct[new], length, ids[ranges(begin, length)])
        return self.words.find(hashes)

    def _encode_chunks(self, block: Block, cuts: np.ndarray, certain: np.ndarray) -> np.ndarray:
        """Ids of the chunks between the cuts, each as if it were a text, one after the other."""
        if len(self.chunks.ids) > KNOWN_TOKENS:
            self.chunks = Known()
        start, end = cuts[:-1], cuts[1:]
        hashes = span_hashes(block, start, end, fold=False)
        distinct, first = np.unique(hashes, return_index=True)
        new = self.chunks.lacks(distinct)
        if new.any():
            a, b = start[first[new]], end[first[new]]
            low, high = np.searchsorted(certain, a, "right"), np.searchsorted(certain, b)
            inside = certain[ranges(low, high - low)]
            # Every chunk's own start, followed by the certain starts inside it.
            n = high - low + 1
            begins = np.empty(n.sum(), np.int64)
            own = np.cumsum(n) - n
            begins[own] = a
            begins[np.delete(np.arange(len(begins)), own)] = inside
            ends = np.append(begins[1:], 0)
            ends[own + n - 1] = b
            length, ids = self._encode_words(block, begins, ends)
            self.chunks.learn(distinct[new], np.add.reduceat(length, own), ids)
        return self.chunks.find(hashes)[1]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the block's texts, and where each text's ids begin and end."""
        cuts, certain = _cuts(block), _certain_starts(block)
        ids = self._encode_chunks(block, cuts, certain)
        starts = np.cumsum(self.lengths[ids]) - self.lengths[ids]

        # Around every join, the span between two certain starts is encoded again as one.
        joins = np.searchsorted(certain, cuts)
        joins = np.unique(joins[certain[joins] != cuts])
        first, end = certain[joins - 1], certain[joins]
        _, repaired = self._encode_words(block, first, end)
        length = self.lengths[repaired]
        moved = np.cumsum(length) - length
        span = np.searchsorted(np.cumsum(end - first), moved, "right")
        moved += (first - (np.cumsum(end - first) - (end - first)))[span]

        near = np.searchsorted(first, starts, "right") - 1
        stays = (near < 0) | (starts >= np.append(end, 0)[near])
        starts, ids = np.concatenate([starts[stays], moved]), np.concatenate([ids[stays], repaired])
        order = np.argsort(starts, kind="stable")
        return ids[order], np.searchsorted(starts[order], block.offsets)


def _cuts(block: Block) -> np.ndarray:
    """Where chunks begin and end: at each text, and where a hash of the last eight bytes says so."""
    data = np.concatenate([block.data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(block.data), "<u8", data, strides=(1,))
    after = np.flatnonzero(mix(windows) % np.uint64(CHUNK_BYTES) == 0) + 8
    after = after[after < len(block.data)]
    begins = np.zeros(len(block.data) + 1, bool)
    begins[after[(data[after] & 0xC0) != 0x80]] = True
    begins[block.offsets] = True
    return np.flatnonzero(begins)


def _certain_starts(block: Block) -> np.ndarray:
    """Where a token begins whatever stands around: at each text, and at ASCII white space after a word."""
    space = NOT_SPACE[block.data] == 0
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.unique(np.concatenate([at[_after_word(block.data, at)], block.offsets]))


def _after_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is no white space, also beyond ASCII."""
    word = NOT_SPACE[data[at - 1]] > 0
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    for c in _WIDE_SPACES:
        near = wide[at[wide] >= len(c)]
        word[near[np.all([data[at[near] - len(c) + k] == b for k, b in enumerate(c)], axis=0)]] = False
    return word


@cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of a tokenizer file, shared by the tasks of a Python worker."""
    return ChunkEncoder(path)


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_texts(documents: DataFrame, tokenizer: str, keep: list[str], decode: str | None = None) -> DataFrame:
    """The ``keep`` columns of ``documents`` and the token ids of ``text``.

    ``tokenizer`` is the path of a byte-level BPE file in the tokenizers
    library's format, which every machine must have. New columns: n_tokens, and
    token_ids as little-endian unsigned 32-bit integers. They take the place of
    kept columns of these names. A null or empty text has no tokens. A special
    token written out in a text becomes its id. With ``decode``, the text that
    the ids give back comes along in a column of that name.
    """
    added = ["n_tokens", "token_ids", *([decode] if decode else [])]
    keep = [c for c in keep if c not in added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        try:
            for batch in batches:
                for block in text_blocks(batch.column("text")):
                    ids, bounds = encoder.encode(block)
                    new = [pa.array(np.diff(bounds), pa.int64()), pa.array(_pieces(ids.astype("<u4", copy=False), bounds), pa.binary())]
                    if decode:
                        ends = np.concatenate([[0], np.cumsum(encoder.lengths[ids])])[bounds]
                        new.append(pa.array([_text(p) for p in _pieces(encoder.decode(ids), ends)], pa.string()))
                    yield with_columns(batch.slice(block.first, block.n_texts), dict(zip(added, new)), keep)
        finally:
            encoder.forget()

    kinds = [T.LongType(), T.BinaryType(), T.StringType()]
    schema = T.StructType([*(documents.schema[c] for c in keep), *(T.StructField(c, k) for c, k in zip(added, kinds))])
    return documents.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, "text"]))).mapInArrow(encode, schema)


def _pieces(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    raw, size = values.tobytes(), values.itemsize
    return [raw[size * a : size * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _text(found: bytes) -> str:
    """Bytes that are no UTF-8, as when a character's tokens are cut apart, become replacement characters."""
    return found.decode("utf-8", "replace")


def decode_tokens(encoded: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``encoded`` and the text of its token_ids, as ``decoded``; null ids give an empty text."""
    keep = [c for c in keep if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(tokenizer)
        for batch in batches:
            texts = [_text(tokens.decode(np.frombuffer(ids.as_py() or b"", "<u4")).tobytes()) for ids in batch.column("token_ids")]
            yield with_columns(batch, {"decoded": pa.array(texts, pa.string())}, keep)

    schema = T.StructType([*(encoded.schema[c] for c in keep), T.StructField("decoded", T.StringType())])
    return encoded.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, "token_ids"]))).mapInArrow(decode, schema)
