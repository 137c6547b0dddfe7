"""Short codes for embedding vectors, by the nearest entries of small codebooks.

Vectors are cut into parts, and every part is replaced by the number of the nearest
entry in its position's codebook. The codebooks are fitted in rounds of assigning all
parts and moving each entry to the mean of its parts, all in whole numbers.

Between rounds every part keeps its few closest entries, with a lower bound for the
distance to each, and one outer bound for all the rest. Bounds loosen by as much as
entries move. A part whose own entry is nearer than all bounds keeps it unseen; others
are settled by exact distances, first among the kept entries and then, if those leave
room for doubt, among all. How many entries are kept follows from how many were needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: Whole steps in a component of 1.
STEPS = 256

#: Largest component in steps; sums of squares stay exact up to it.
LARGEST = 1 << 26

#: Vectors that a task assigns at a time.
ASSIGNED = 2_000


class Near(NamedTuple):
    """For every vector and part: its closest entries, bounds for them, and one for the rest.

    The first entry is the part's own. Distances are no less than the bounds.
    """

    entry: np.ndarray
    bound: np.ndarray
    outer: np.ndarray


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances over the last axis."""
    return ((parts - entries) ** 2).sum(axis=-1)


def _below(distance: np.ndarray) -> np.ndarray:
    """Short numbers that are no more than the given distances."""
    short = np.minimum(distance, 60_000).astype(np.float16)
    return np.where(short > distance, np.nextafter(short, np.float16(-np.inf)), short).astype(np.float16)


def nearest(parts: np.ndarray, codebook: np.ndarray, kept: int) -> Near:
    """Closest entries by comparing all; ``parts`` are (n, size) and ``codebook`` (entries, size)."""
    distance = squared(parts[:, None], codebook[None])
    order = np.argsort(distance, axis=1, kind="stable")[:, : kept + 1]
    root = np.sqrt(np.take_along_axis(distance, order, 1))
    outer = root[:, kept] if order.shape[1] > kept else np.full(len(parts), np.inf)
    return Near(order[:, :kept], _below(root[:, :kept]), _below(outer))


def settle(parts: np.ndarray, codebook: np.ndarray, near: Near, moved: np.ndarray, kept: int) -> tuple[Near, int]:
    """Closest entries after the entries of one part position moved, and how many had to be looked at.

    Ties go to the lower entry. Parts are seen again only where the bounds leave a doubt.
    """
    entry = near.entry.astype(np.int64)
    bound = near.bound.astype(np.float64) - moved[entry]
    outer = near.outer.astype(np.float64) - moved.max(initial=0)
    own = np.sqrt(squared(parts, codebook[entry[:, 0]]))
    bound[:, 0] = own
    rest = np.minimum(bound[:, 1:].min(axis=1, initial=np.inf), outer)
    unsure = np.flatnonzero(own >= rest * (1 - 1e-9))
    depth = 1
    if len(unsure):
        exact = squared(parts[unsure, None], codebook[entry[unsure]])
        order = np.lexsort((entry[unsure], exact), axis=1)
        depth = 1 + int(order[:, 0].max())
        entry[unsure] = np.take_along_axis(entry[unsure], order, 1)
        bound[unsure] = np.sqrt(np.take_along_axis(exact, order, 1))
        open_ = unsure[bound[unsure, 0] >= outer[unsure] * (1 - 1e-9)]
        if len(open_):
            again = nearest(parts[open_], codebook, entry.shape[1])
            entry[open_], bound[open_], outer[open_] = again
            depth = entry.shape[1]
    if kept < entry.shape[1]:
        outer = np.minimum(outer, bound[:, kept:].min(axis=1))
        entry, bound = entry[:, :kept], bound[:, :kept]
    return Near(entry, _below(np.maximum(bound, 0)), _below(np.maximum(outer, 0))), depth


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, steps) of the vectors that have a code: components in whole steps, rounded down.

    Left out are null and empty vectors and those with a null or non-finite component.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    steps = F.transform(x, lambda v: F.floor(v.cast("double") * STEPS).cast("int"))
    return vectors.where((F.size(x) > 0) & finite).select("vec_id", "label", steps.alias("steps"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of one length as rows of part positions."""
    flat = column.flatten().to_numpy().astype(np.int64)
    if len(flat) != len(column) * size or len(set(np.diff(column.offsets.to_numpy()).tolist())) > 1:
        raise ValueError(f"vectors have to have {size} components each")
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST / STEPS:.0f} have no exact distances")
    return flat.reshape(len(column), PARTS, size // PARTS)


def _assigned(vectors: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None, kept: int) -> DataFrame:
    """A round: every vector with its near entries and error, and rows of sums for the entries.

    ``moved`` is how far each entry moved since the last round, None in the first.
    Rows of sums have a ``place`` (part, entry and component or count) and a ``total``;
    place -1 has how many kept entries a task had to look at.
    """
    n_entries, size = codebooks.shape[1], PARTS * codebooks.shape[2]
    shared = vectors.sparkSession.sparkContext.broadcast((codebooks, moved))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, moved = shared.value
        sums = np.zeros((PARTS, n_entries, codebooks.shape[2] + 1), np.int64)
        deepest = 1
        for batch in (b.slice(k, ASSIGNED) for b in batches for k in range(0, len(b), ASSIGNED)):
            parts = _matrix(batch.column("steps"), size)
            found, error = [], np.zeros(len(batch), np.int64)
            for p in range(PARTS):
                if moved is None:
                    near = nearest(parts[:, p], codebooks[p], kept)
                else:
                    near, depth = settle(parts[:, p], codebooks[p], _unpacked(batch, p), moved[p], kept)
                    deepest = max(deepest, depth)
                own = near.entry[:, 0]
                error += squared(parts[:, p], codebooks[p][own])
                np.add.at(sums[p], own, np.concatenate([parts[:, p], np.ones((len(own), 1), np.int64)], axis=1))
                found.append(near)
            yield _state(batch, found, error)
        places = np.flatnonzero(sums)
        if places.size:
            yield _rows(batch, place=np.append(places, -1), total=np.append(sums.ravel()[places], deepest))

    given = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    columns = f"{given}, steps array<int>, entry binary, bound binary, outer binary, error long, place long, total long"
    return stored(vectors.mapInArrow(assign, columns), "assigned-vectors")


def _rows(like: pa.RecordBatch, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch of all columns of a round's result, null where not given."""
    kinds = {c: like.schema.field(c).type for c in ("vec_id", "label", "steps")}
    kinds |= dict.fromkeys(("entry", "bound", "outer"), pa.binary()) | dict.fromkeys(("error", "place", "total"), pa.int64())
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c]) if c in columns else pa.nulls(n, k) for c, k in kinds.items()], list(kinds))


def _state(batch: pa.RecordBatch, found: list[Near], error: np.ndarray) -> pa.RecordBatch:
    def packed(arrays: list[np.ndarray], kind: type) -> pa.Array:
        return pa.array([row.tobytes() for row in np.stack(arrays, axis=1).astype(kind)], pa.binary())

    kept = {c: batch.column(c) for c in ("vec_id", "label", "steps")}
    entry, bound, outer = zip(*found)
    return _rows(batch, **kept, entry=packed(entry, np.uint8), bound=packed(bound, np.float16), outer=packed(outer, np.float16), error=error)


def _unpacked(batch: pa.RecordBatch, part: int) -> Near:
    """The near entries of one part position, as the last round left them."""
    n = len(batch)
    entry, bound, outer = (
        np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(n, PARTS, -1)[:, part]
        for c, kind in (("entry", np.uint8), ("bound", np.float16), ("outer", np.float16))
    )
    return Near(entry, bound, outer[:, 0])


def _moved_entries(codebooks: np.ndarray, assigned: DataFrame) -> tuple[np.ndarray, int]:
    """Entries at the mean of their parts, rounded down, and how many near entries were needed."""
    rows = assigned.where("place IS NOT NULL")
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    deepest = 1
    for place, total, most in rows.groupBy("place").agg(F.sum("total"), F.max("total")).collect():
        if place < 0:
            deepest = most
        else:
            sums.ravel()[place] = total
    used = sums[..., -1] > 0
    new = codebooks.copy()
    new[used] = sums[..., :-1][used] // sums[..., -1:][used]
    return new, deepest


def vector_codes(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks behind them.

    The codes have vec_id, label, code (two hexadecimal digits for each of PARTS
    parts) and error (squared distance to the entries, in whole steps). The
    codebooks are an array of part, entry and component. They start as the parts
    of the vectors with the smallest vec_ids, at most 256.

    See :func:`whole_vectors` for vectors without a code. All others have to have
    the same number of components, a multiple of PARTS. Rows that repeat a vec_id
    are vectors of their own; a null vec_id comes first in the order.
    """
    state = whole_vectors(vectors)
    first = state.orderBy("vec_id", "steps").limit(entries).collect()
    if not first:
        return _coded(state.sparkSession, None), np.zeros((PARTS, 0, 0), np.int64)
    size = len(first[0].steps)
    if size % PARTS:
        raise ValueError(f"{size} components can't be cut into {PARTS} equal parts")
    codebooks = _matrix(pa.array([r.steps for r in first], pa.list_(pa.int32())), size).transpose(1, 0, 2)
    kept, moved = max(1, codebooks.shape[1] // 8), None
    for _ in range(rounds):
        state = _assigned(state, codebooks, moved, kept)
        new, deepest = _moved_entries(codebooks, state)
        if moved is not None:
            kept = min(kept, max(2, deepest))
        moved = np.sqrt(squared(new, codebooks)) * (1 + 1e-9)
        codebooks, state = new, state.where("place IS NULL")
    return _coded(state.sparkSession, _assigned(state, codebooks, moved, 1)), codebooks


def _coded(spark: SparkSession, state: DataFrame | None) -> DataFrame:
    if state is None:
        return spark.createDataFrame([], "vec_id long, label int, code string, error long")
    return state.where("place IS NULL").select("vec_id", "label", F.lower(F.hex("entry")).alias("code"), "error")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, in decimal digits and joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the error of all vectors of the same label; nulls are one label."""
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
