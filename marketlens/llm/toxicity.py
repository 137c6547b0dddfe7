"""Toxic passages: maximum-scoring segments of words, and how likely they are by chance.

Words score by how much more often toxic documents have them than clean ones. A
passage is a run of words whose scores add up to more than any longer or shorter
run's. How high the best passages of a harmless text of some length come follows
an extreme-value distribution, which turns passages into a score for the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.labelled import training_documents
from marketlens.llm.texts import LETTERS_DIGITS, Block, text_blocks, with_columns, words_of

#: Word scores, each shared by the words that hash to its place.
PLACES = 1 << 20

#: Weight of the Dirichlet prior, in which words are as frequent as in all documents together.
PRIOR = 0.16

#: Standard errors by which a word's log-odds shrink towards 0.
CAUTION = 1.75

#: Score from which a passage counts.
LEAST = 1.0

#: What every word costs a passage, so that passages end.
COST = 0.1


class Model(NamedTuple):
    """Word scores, and the constants of chance passages.

    In a harmless text of n words, ``k * n * exp(-rate * (s - LEAST))`` passages score s or more.
    """

    scores: np.ndarray
    rate: float
    k: float
    toxic_share: float


def _places(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = words_of(block, LETTERS_DIGITS)
    return (words.hash % np.uint64(PLACES)).astype(np.int64), words.text, words.start, words.end


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> Model:
    """Model of the labelled documents that are not held out.

    Without both labels among them, nothing scores and every text is as toxic
    as the labels are on average.
    """
    training = training_documents(documents, labels, label)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of each label that have a word of each place; all documents at place -1."""
        having = np.zeros((2, PLACES + 1), np.int64)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for block in text_blocks(batch.column("text")):
                place, text, _, _ = _places(block)
                pairs = np.unique(np.concatenate([text * (PLACES + 1) + place + 1, np.arange(block.n_texts) * (PLACES + 1)]))
                of = labels[block.first + pairs // (PLACES + 1)]
                for k in (0, 1):
                    having[k] += np.bincount(pairs[of == k] % (PLACES + 1), minlength=PLACES + 1)
        found = np.flatnonzero(having.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found - 1), *map(pa.array, having[:, found])], ["place", "clean", "toxic"])

    calibrating = F.pmod("sketch", F.lit(4)) == 0
    counts = training.where(~calibrating).select("text", "label").mapInArrow(count, "place long, clean long, toxic long")
    # Words of one or two documents can't differ enough between the labels to score.
    table = counts.groupBy("place").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 2").toPandas()
    totals, words = table[table["place"] < 0], table[table["place"] >= 0]
    n_clean, n_toxic = (int(totals[c].sum()) for c in ("clean", "toxic"))
    scores = np.zeros(PLACES)
    share = float(training.agg(F.avg("label")).first()[0] or 0.0)
    if not n_clean or not n_toxic:
        return Model(scores, 1.0, 1.0, share)
    scores[words["place"].to_numpy()] = log_odds(words["toxic"].to_numpy(), words["clean"].to_numpy())
    return _calibrated(training.where(calibrating & (F.col("label") == 0)), scores, share)


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How much more often toxic documents have each word, given how many of either label have it.

    Both labels' word frequencies have one Dirichlet prior, so that a rare word
    scores little, and the rest shrinks by its standard error.
    """
    prior = PRIOR * (toxic + clean)
    toxic, clean = toxic + prior, clean + prior
    odds = np.log(toxic / np.maximum(toxic.sum() - toxic, 1)) - np.log(clean / np.maximum(clean.sum() - clean, 1))
    return np.sign(odds) * np.maximum(np.abs(odds) - CAUTION * np.sqrt(1 / toxic + 1 / clean), 0)


def _calibrated(clean: DataFrame, scores: np.ndarray, share: float) -> Model:
    """The model whose chance passages are as those of clean documents not counted before.

    Their number follows from the documents' length, and what they score above LEAST is
    exponential. One passage of LEAST + 1 in one word more keeps both constants finite.
    """
    shared = clean.sparkSession.sparkContext.broadcast(scores)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                place, text, _, _ = _places(block)
                found = [p[2] for x in passages(shared.value[place], text, block.n_texts) for p in x if p[2] >= LEAST]
                sums = {"words": len(place), "passages": len(found), "above": float(sum(found)) - LEAST * len(found)}
                yield pa.RecordBatch.from_pylist([sums])

    sums = clean.mapInArrow(measure, "words long, passages long, above double").groupBy().sum().first()
    words, found, above = (x or 0 for x in sums)
    return Model(scores, (found + 1) / (above + 1), (found + 1) / (words + 1), share)


def passages(scores: np.ndarray, text: np.ndarray, n_texts: int) -> list[list[tuple[int, int, float]]]:
    """All maximal passages of each text: first word, last word and score.

    One scan over the words that score more than COST; what stands between two
    of them only lowers the running total.
    """
    gain = scores - COST
    total = np.concatenate([[0.0], np.cumsum(gain)])
    found: list[list[tuple[int, int, float]]] = [[] for _ in range(n_texts)]
    high = np.flatnonzero(gain > 0)
    for at, t, before, after in zip(high.tolist(), text[high].tolist(), total[high].tolist(), total[high + 1].tolist()):
        done = found[t]
        first = at
        while True:
            # The last passage that begins at a lower total; those after it can't be extended.
            k = len(done) - 1
            while k >= 0 and done[k][1] >= before:
                k = done[k][3]
            if k < 0 or done[k][2] >= after:
                break
            first, before = done[k][0], done[k][1]
            del done[k:]
        done.append((first, before, after, k, at))
    return [[(x[0], x[4], x[2] - x[1]) for x in done] for done in found]


def text_score(found: list[float], n_words: int, model: Model) -> float:
    """Chance that a text is toxic, given its passages' scores.

    Chance gives a text ``expected`` passages as good as its r-th best. If that is
    below 1, r of them come by chance in ``expected**r / r!`` of harmless texts.
    The least likely r counts.
    """
    log_chance = 0.0
    for r, s in enumerate(sorted(found, reverse=True), 1):
        log_expected = math.log(model.k * n_words) - model.rate * (s - LEAST)
        if s < LEAST or log_expected >= 0:
            break
        log_chance = min(log_chance, r * log_expected - math.lgamma(r + 1))
    chance = math.exp(log_chance)
    odds = model.toxic_share / max(1e-9, 1 - model.toxic_share)
    return odds / (odds + chance) if odds else 0.0


def score_toxicity(documents: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``documents``, ``score`` and ``passages``.

    ``score`` is from 0 to 1, higher for toxic texts; null and empty texts score
    as the share of toxic labels. ``passages`` has the byte span and score of
    every passage that fewer than one in twenty harmless texts of that length
    have by chance.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                place, text, start, end = _places(block)
                n = np.bincount(text, minlength=block.n_texts).tolist()
                found = passages(model.scores[place], text, block.n_texts)
                least = [LEAST + math.log(max(1, 20 * model.k * m)) / model.rate for m in n]
                spans = [
                    [{"start": int(start[a]), "end": int(end[b]), "score": s} for a, b, s in x if s >= low]
                    for x, low in zip(found, least)
                ]
                for x, offset in zip(spans, block.offsets.tolist()):
                    for p in x:
                        p["start"], p["end"] = p["start"] - offset, p["end"] - offset
                scores = [text_score([s for _, _, s in x], m, model) for x, m in zip(found, n)]
                new = {"score": pa.array(scores, pa.float64()), "passages": pa.array(spans, _SPANS)}
                yield with_columns(batch.slice(block.first, block.n_texts), new, keep)

    added = T._parse_datatype_string("score double, passages array<struct<start: int, end: int, score: double>>")
    schema = T.StructType([*(documents.schema[c] for c in keep), *added])
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, schema)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
