"""Quality of documents: logistic regression on hashed word n-grams.

The weights come from follow-the-regularised-leader updates, which keep the
weights of uninformative n-grams at zero. Shares of the training documents are
fitted side by side from the same start, and the fits are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.labelled import training_documents
from marketlens.llm.texts import LETTERS_OR_SIGNS, Block, Words, mix, ngram_hashes, text_blocks, with_columns, words_of

#: Weights, each shared by the n-grams that hash to its place.
PLACES = 1 << 18
ROUNDS = 2

_AGAIN = np.uint64(0x5851F42D4C957F2D)


class Leader:
    """Follow-the-regularised-leader state of a logistic regression."""

    def __init__(self, weights: np.ndarray, rate: float = 0.5, beta: float = 0.1, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.beta, self.l1, self.l2 = rate, beta, l1, l2
        self.squares = np.zeros_like(weights)
        self.sums = -weights * (beta / rate + l2) - np.sign(weights) * l1

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.sums[at]
        strength = (self.beta + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / strength)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update with one document, given its distinct places and their values."""
        now = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
        squares = self.squares[at] + slope**2
        self.sums[at] += slope - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * now
        self.squares[at] = squares


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Place and text of every word and word pair, text by text.

    Runs of letters and runs of other signs are words. A word that repeats the
    one before it counts as the word "again". The last place stands in every
    text for the regression's constant.
    """
    words = words_of(block, LETTERS_OR_SIGNS, fold=False)
    again = np.zeros(len(words.hash), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    words = Words(words.start, words.end, np.where(again, _AGAIN, words.hash), words.text)
    pairs, first = ngram_hashes(words, 2)
    place = np.concatenate([mix(words.hash), pairs]) % np.uint64(PLACES - 1)
    return place.astype(np.int64), np.concatenate([words.text, words.text[first]])


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = ROUNDS) -> np.ndarray:
    """Weights fitted to the labelled documents that are not held out."""
    training = training_documents(documents, labels, label).select("text", "label")
    weights = np.zeros(PLACES)
    for _ in range(rounds):
        start = documents.sparkSession.sparkContext.broadcast(weights)
        shares = training.mapInArrow(lambda batches: _fit_share(batches, start.value), "weights binary").toPandas()
        if len(shares):
            weights = np.mean([np.frombuffer(w, np.float64) for w in shares["weights"]], axis=0)
    return weights


def _fit_share(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    leader, seen = Leader(weights), False
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for block in text_blocks(batch.column("text")):
            place, text = features(block)
            order = np.argsort(text, kind="stable")
            bounds = np.searchsorted(text[order], np.arange(block.n_texts + 1))
            for k in range(block.n_texts):
                at, counts = np.unique(place[order[bounds[k] : bounds[k + 1]]], return_counts=True)
                values = np.append(counts / max(1, counts.sum()) * SCALE, 1.0)
                leader.learn(np.append(at, PLACES - 1), values, labels[block.first + k])
                seen = True
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([leader.weights(slice(None)).tobytes()], pa.binary())], ["weights"])


#: Weight of a text's n-grams together, against 1 for the constant.
SCALE = 20.0


def score_texts(block: Block, weights: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each text of a block."""
    place, text = features(block)
    total = np.bincount(text, weights[place], block.n_texts)
    count = np.bincount(text, minlength=block.n_texts)
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) * SCALE + weights[-1])))


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with a ``score`` from 0 to 1, higher for better texts.

    Null and empty texts score what the regression's constant gives.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    names = documents.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = pa.array(score_texts(block, shared.value), pa.float64())
                yield with_columns(batch.slice(block.first, block.n_texts), {"score": found}, names)

    schema = T.StructType([*documents.schema, T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(score, schema)
