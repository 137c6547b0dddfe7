"""The tree of conversations that begin alike, and what sharing their beginnings saves.

Every distinct sequence of first turns is a node, named by a hash that is carried on
from turn to turn. An Euler tour enters and leaves every node once. It is a linked
list, whose running totals tell how many leaves and saved words lie between a node's
two arcs, which is in its subtree. Turns, siblings and members are dealt out in order,
so that neither a long conversation nor a node with many children or members has to
fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.list_ranking import running_totals
from marketlens.llm.storage import stored

#: Name of the node without turns.
ROOT = bytes(16)

#: Conversation ids that are joined to one text at a time.
JOINED_IDS = 50_000

_BASE = 0x9E3779B97F4A7C15F39CC0605CEDC835
_ALL = (1 << 128) - 1


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _dealt(table: DataFrame, *order: str) -> DataFrame:
    """Rows in partitions that follow each other in order, also inside."""
    return table.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())


_PREFIXES = pa.schema(
    [("part", pa.int32()), ("conv_id", pa.int64()), ("cut", pa.bool_()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("words", pa.int64())]
)
_PREFIX_COLUMNS = "part int, conv_id long, cut boolean, depth long, node binary, parent binary, words long"


def _carried_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix of every turn (conv_id, digest, words, part), given in order.

    The first conversation of a partition can have begun in an earlier one; its rows are marked as cut.
    """

    def prefixes() -> Iterator[tuple]:
        cut = True
        for conv_id, turns in groupby(_rows(batches), lambda row: row[0]):
            node, before = 0, ROOT
            for depth, (_, digest, words, part) in enumerate(turns, 1):
                node = (node * _BASE + int.from_bytes(digest, "little")) & _ALL
                name = node.to_bytes(16, "little")
                yield part, conv_id, cut, depth, name, before, words
                before = name
            cut = False

    return _batches(prefixes(), _PREFIXES)


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words) of every turn of every conversation."""
    said = F.concat_ws(":", F.length("role"), "role", "text")
    digests = turns.select("conv_id", "turn", F.substring(F.unhex(F.sha2(said, 256)), 1, 16).alias("digest"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    dealt = _dealt(digests, "conv_id", "turn", "digest").select("conv_id", "digest", "words", "part")
    found = stored(dealt.mapInArrow(_carried_on, _PREFIX_COLUMNS), "prefixes")
    last = F.max(F.struct("conv_id", "depth", "node"))
    ends = found.groupBy("part").agg(F.min("conv_id").alias("first"), last.alias("last")).orderBy("part").collect()
    carried: dict[int, tuple[int, int]] = {}
    conv_id, depth, node = None, 0, 0
    for end in ends:
        length, value = end.last.depth, int.from_bytes(end.last.node, "little")
        if end.first == conv_id:
            carried[end.part] = depth, node
            if end.last.conv_id == conv_id:
                length, value = depth + length, (node * pow(_BASE, length, _ALL + 1) + value) & _ALL
        conv_id, depth, node = end.last.conv_id, length, value

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def moved(name: bytes, places: int, before: int) -> bytes:
            return ((before * pow(_BASE, places, _ALL + 1) + int.from_bytes(name, "little")) & _ALL).to_bytes(16, "little")

        def whole() -> Iterator[tuple]:
            for part, conv_id, cut, depth, node, parent, words in _rows(batches):
                more, before = carried.get(part, (0, 0))
                yield part, conv_id, cut, depth + more, moved(node, depth, before), moved(parent, depth - 1, before), words

        return _batches(whole(), _PREFIXES)

    joined = found.where("cut").mapInArrow(join, _PREFIX_COLUMNS)
    return stored(found.where("NOT cut").unionByName(joined).drop("part", "cut"), "prefixes")


def _next_siblings(nodes: DataFrame) -> DataFrame:
    """(node, parent, sibling): the next child of the same parent, null after the last."""
    dealt = stored(_dealt(nodes.where(F.col("node") != ROOT).select("parent", "node"), "parent", "node"), "siblings")
    row = F.struct("parent", "node")
    inside = F.lead(row).over(Window.partitionBy("part").orderBy("parent", "node"))
    # The last row of a partition is followed by the first one of the next.
    firsts = dealt.groupBy("part").agg(F.min(row).alias("first"))
    over = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("over"))
    follows = dealt.withColumn("inside", inside).join(over, "part").withColumn("follows", F.coalesce("inside", "over"))
    return follows.select("node", "parent", F.when(F.col("follows.parent") == F.col("parent"), F.col("follows.node")).alias("sibling"))


def _subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): sums over each node's subtree, by the Euler tour of the tree."""

    def arc(node: str, side: str) -> F.Column:
        return F.concat(F.col(node), F.lit(side.encode()))

    nothing = [F.lit(0).cast("long").alias(v) for v in values]
    first = nodes.where(F.col("node") != ROOT).groupBy("parent").agg(F.min("node").alias("child")).withColumnRenamed("parent", "node")
    enter = nodes.join(first, "node", "left").select(arc("node", "<").alias("item"), F.coalesce(arc("child", "<"), arc("node", ">")).alias("next"), *values)
    leave = _next_siblings(nodes).select(arc("node", ">").alias("item"), F.coalesce(arc("sibling", "<"), arc("parent", ">")).alias("next"), *nothing)
    end = nodes.where(F.col("node") == ROOT).select(arc("node", ">").alias("item"), F.lit(None).cast("binary").alias("next"), *nothing)
    totals = running_totals(enter.unionByName(leave).unionByName(end), values)
    left = F.substring("item", 17, 1) == F.lit(b">")
    between = (F.sum(F.when(left, F.col(v)).otherwise(-F.col(v))).alias(v) for v in values)
    return totals.groupBy(F.substring("item", 1, 16).alias("node")).agg(*between)


_CHUNKS = pa.schema([("node", pa.binary()), ("part", pa.int32()), ("place", pa.int32()), ("ids", pa.string())])


def _ids_digests(members: DataFrame) -> DataFrame:
    """(node, ids_sha256) of the conv_ids of ``members`` (node, conv_id), in order and comma-joined.

    Ids are sorted and joined in many tasks. A digest has to read its text from
    the start, so the joined pieces of one node go through one task, one by one.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for node, rows in groupby(_rows(batches), lambda row: row[0]):
                place = 0
                while some := list(islice(rows, JOINED_IDS)):
                    yield node, some[0][2], place, ",".join(str(row[1]) for row in some)
                    place += 1

        return _batches(pieces(), _CHUNKS)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for node, rows in groupby(_rows(batches), lambda row: row[0]):
                text, comma = hashlib.sha256(), b""
                for *_, ids in rows:
                    text.update(comma + ids.encode())
                    comma = b","
                yield node, text.hexdigest()

        return _batches(digests(), pa.schema([("node", pa.binary()), ("ids_sha256", pa.string())]))

    pieces = _dealt(members.select("node", "conv_id"), "node", "conv_id").mapInArrow(join, "node binary, part int, place int, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "part", "place").mapInArrow(digest, "node binary, ids_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree of conversation beginnings.

    ``turns`` has conv_id, turn, role and text, and ``conversations`` the conv_ids
    that there are, also those without turns; by default, those of ``turns``. A
    conversation's turns are in order of ``turn``, null first, and repeated ones
    in an order that only depends on what they say. Null roles and texts are
    empty. Rows without a conv_id are left out, other columns are not read.

    A node stands for the same first ``depth`` turns of n_convs conversations,
    the smallest of which gives its conv_id. The root has depth 0. Columns:
    conv_id, depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (nodes without children in the subtree, which includes its top),
    saved_tokens (words of the last turn times all conversations but one, over the
    subtree) and ends_sha256 (digest of the conv_ids that end there).
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    known = (turns if conversations is None else conversations).where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
    prefixes = _prefixes(turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *said))
    members = stored(known.distinct(), "conversations")

    grouped = prefixes.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    top = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = top.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = stored(grouped.unionByName(root), "nodes")
    counts = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(counts, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "nodes")

    weights = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    subtrees = _subtree_totals(weights, ["n_leaves", "saved_tokens"])
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = members.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256().hexdigest()
    return (
        nodes.join(subtrees, "node")
        .join(_ids_digests(ends), "node", "left")
        .join(above, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ids_sha256", F.lit(none)).alias("ends_sha256"))
    )
