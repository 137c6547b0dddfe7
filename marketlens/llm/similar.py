"""Near copies: documents whose sets of word n-grams overlap by a given share.

The join is exact. Sets that link share so many n-grams that some of them are among
a fixed part of each set, and one is among the rarest of that part. An index of those
brings possible partners into groups, and every other set is left alone. A group is joined in one task, or in pairs of parts if it is large:

- Sets are numbered by size, so that the lists of an n-gram's sets are in order of
  size, and the part with sets that are too small is skipped at once.
- The overlaps of one set with all others give those of a very similar set: only the
  lists of the few n-grams in which the two differ are added or taken away.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.storage import stored
from marketlens.llm.texts import NOT_SPACE, Block, Words, mix, ngram_hashes, ranges, text_blocks, words_of

NGRAM_WORDS = 5

#: Least overlap of linked sets: intersection over union, in percent.
PERCENT = 80

#: n-grams that come last in the order of rarity, in order of their frequency.
FREQUENT_NGRAMS = 1 << 17

#: n-grams among which a task looks for repeated ones at a time.
COUNTED_NGRAMS = 4_000_000

#: Sets under one frequent n-gram that a task brings together at a time.
LISTED_SETS = 20_000

#: n-grams of a group's sets that one task joins, at most; larger groups are joined in parts.
GROUP_NGRAMS = 4_000_000


class Sets(NamedTuple):
    """The n-gram sets of a block's texts: hashes in order, text by text."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def names(self) -> np.ndarray:
        """A hash of each whole set."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.values), dtype=np.uint64)])
        return mix(np.diff(sums[self.bounds]) + self.sizes.astype(np.uint64)).view(np.int64)


def ngram_sets(block: Block, size: int = NGRAM_WORDS) -> Sets:
    """Distinct n-grams of each text; of fewer words, all of them are one n-gram."""
    words = words_of(block, NOT_SPACE)
    counts = words.counts(block.n_texts)
    found, first = ngram_hashes(words, size)
    values, texts = [found], [words.text[first]]
    few = counts[words.text] < size
    short = Words(*(column[few] for column in words))
    for n in range(1, size):
        found, first = ngram_hashes(short, n)
        whole = counts[short.text[first]] == n
        values.append(found[whole] + np.uint64(n))
        texts.append(short.text[first][whole])
    text = np.concatenate(texts)
    order = np.argsort(text, kind="stable")
    text, value = text[order], np.concatenate(values)[order]
    bounds = np.searchsorted(text, np.arange(block.n_texts + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = (np.diff(value) != 0) | (np.diff(text) != 0)
    return Sets(value[new], np.concatenate([[0], np.cumsum(new)])[bounds])


def _repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
    """n-grams that at least three of the given sets have, with their counts."""
    values = np.sort(np.concatenate(parts))
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    counts = np.diff(np.append(begins, len(values)))
    often = counts > 2
    return _row(name=values[begins[often]].view(np.int64), count=counts[often])


def _row(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch of (doc_id, name, size, count), null where not given."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c]) if c in columns else pa.nulls(n, pa.int64()) for c in _ROW], _ROW)


_ROW = ["doc_id", "name", "size", "count"]


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and size of every document's set, and the n-grams repeated among different sets."""
    parts, n, seen = [], 0, np.zeros(0, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            sets = ngram_sets(block)
            names = sets.names()
            yield _row(doc_id=batch.column("doc_id").slice(block.first, block.n_texts), name=names, size=sets.sizes)
            new = _first_of_each(names, seen)
            seen = np.concatenate([seen, names[new]])
            parts.append(sets.values[ranges(sets.bounds[:-1][new], sets.sizes[new])])
            n += len(parts[-1])
            if n >= COUNTED_NGRAMS:
                yield _repeated(parts)
                parts, n, seen = [], 0, np.zeros(0, np.int64)
    if parts:
        yield _repeated(parts)


def _first_of_each(names: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Places of names that aren't in ``seen``, each once."""
    order = np.argsort(names, kind="stable")
    new = order[np.concatenate([[True], np.diff(names[order]) != 0])]
    return np.sort(new[~np.isin(names[new], seen)])


def _needed(size: np.ndarray | Column) -> np.ndarray | Column:
    """Least number of n-grams that a set of ``size`` shares with a partner."""
    return (size * PERCENT + 99) / 100 if isinstance(size, Column) else (size * PERCENT + 99) // 100


def _index(documents: DataFrame, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Part of each set's n-grams: ngram, share, count, name, size.

    n-grams are taken in one order for all sets, the ``frequent`` ones last.
    Of its first n - needed + k, a set of n shares at least k with any partner
    (or fewer, if the partner's k is less); here k is a tenth of n. ``counts``
    has how many sets have a frequent n-gram about; their lists are dealt out in
    shares of about LISTED_SETS.
    """
    by_count = np.argsort(counts, kind="stable")
    rank = np.empty(len(counts), np.int64)
    rank[by_count] = np.arange(1, len(counts) + 1)
    shared = documents.sparkSession.sparkContext.broadcast((frequent, rank, counts))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank, counts = shared.value
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = ngram_sets(block)
                names, sizes = sets.names(), sets.sizes
                new = _first_of_each(names, seen)
                new = new[sizes[new] > 0]
                seen = np.concatenate([seen[-COUNTED_NGRAMS // 8 :], names[new]])
                values = sets.values[ranges(sets.bounds[:-1][new], sizes[new])]
                of = np.repeat(np.arange(len(new)), sizes[new])
                at = np.minimum(np.searchsorted(frequent, values), max(0, len(frequent) - 1))
                often = frequent[at] == values if len(frequent) else np.zeros(len(values), bool)
                place = of * (len(frequent) + 1)
                place[often] += rank[at[often]]
                order = np.argsort(place, kind="stable")
                taken = np.minimum(sizes[new] - _needed(sizes[new]) + sizes[new] // 10 + 1, sizes[new])
                first = np.cumsum(sizes[new]) - sizes[new]
                kept = order[ranges(first, taken)]
                name = names[new][of[kept]]
                count, share = np.zeros(len(kept), np.int64), np.zeros(len(kept), np.int32)
                hot = np.flatnonzero(often[kept])
                count[hot] = counts[at[kept[hot]]]
                shares = count // LISTED_SETS + 1
                share[shares > 1] = (1 + name % shares)[shares > 1]
                columns = {"ngram": values[kept].view(np.int64), "share": share, "count": count, "name": name, "size": sizes[new][of[kept]]}
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns.values())), list(columns))

    return documents.select("text").mapInArrow(index, "ngram long, share int, count long, name long, size long")


def _possible_links(index: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets under an n-gram: each with the least of its share, and those.

    A set leaves out its most frequent n-grams, as many as it shares with any
    partner beyond one. So a passage that many documents have joins nothing.
    """
    together = Window.partitionBy("ngram", "share")
    listed = index.withColumn("count", F.when(F.col("share") > 0, F.col("count")).otherwise(F.count("*").over(together))).where("count > 1")
    place = F.dense_rank().over(Window.partitionBy("name").orderBy(F.desc("count"), "ngram"))
    spare = F.floor(F.floor(_needed(F.col("size"))) / 10)
    rarest = listed.withColumn("place", place).where(F.col("place") > spare).select("ngram", "share", "name")
    firsts = rarest.where("share > 0").groupBy("ngram", "share").agg(F.min("name").alias("name"))
    over_shares = firsts.withColumn("a", F.min("name").over(Window.partitionBy("ngram")))
    links = rarest.withColumn("a", F.min("name").over(together)).unionByName(over_shares)
    return links.where("a != name").select("a", F.col("name").alias("b")).distinct()


def linked_in_group(sets: list[np.ndarray], copies: np.ndarray, parts: np.ndarray, apart: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a group: its component's first set, and how many documents it links to.

    ``copies`` has the documents of each set. With ``apart``, only links between
    different ``parts`` count, as others are found in other tasks.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(s) for s in sets])[order]
    copies, parts, n = copies[order], parts[order], len(sets)
    _, ngram = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    keys = np.sort(ngram * n + np.repeat(np.arange(n), sizes))
    ends = np.searchsorted(keys, np.arange(ngram.max(initial=-1) + 1) * n + n)
    component, links, done = np.arange(n), np.zeros(n, np.int64), np.zeros(n, bool)

    def overlaps(ngrams: np.ndarray, least: int) -> np.ndarray:
        """How many of the n-grams each set from number ``least`` on has."""
        begin = np.searchsorted(keys, ngrams * n + least)
        return np.bincount(keys[ranges(begin, ends[ngrams] - begin)] % n, minlength=n)

    def settle(x: int, overlap: np.ndarray) -> np.ndarray:
        linked = overlap * 100 >= (sizes + sizes[x] - overlap) * PERCENT
        linked[x] = False
        similar = np.flatnonzero(linked & ~done)
        if apart:
            linked &= parts != parts[x]
        links[x] = copies[linked].sum()
        met = component[linked]
        if len(met) and (met != component[x]).any():
            met = np.unique(np.append(met, component[x]))
            component[np.isin(component, met)] = met[0]
        done[x] = True
        return similar

    for x in range(n):
        if done[x]:
            continue
        own = ngram[bounds[x] : bounds[x + 1]]
        least = int(np.searchsorted(sizes, _needed(sizes[x])))
        overlap = overlaps(own, least)
        for y in settle(x, overlap):
            other = ngram[bounds[y] : bounds[y + 1]]
            more, less = np.setdiff1d(other, own, assume_unique=True), np.setdiff1d(own, other, assume_unique=True)
            settle(y, overlap + overlaps(more, least) - overlaps(less, least))
    first, counted = np.empty(n, np.int64), np.empty(n, np.int64)
    first[order], counted[order] = order[component], links
    return first, counted


def _join_group(table: pa.Table) -> pa.Table:
    names = table.column("name").to_numpy()
    _, once = np.unique(names, return_index=True)
    table = table.take(once)
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("ngrams")]
    first, links = linked_in_group(sets, table.column("copies").to_numpy(), table.column("part").to_numpy(), table.column("low")[0] != table.column("high")[0])
    names = names[once]
    return pa.table({"a": names[first], "b": names, "links": links})


def similar_documents(documents: DataFrame) -> DataFrame:
    """For every row of ``documents`` (doc_id, text), the near copies it belongs to.

    Words are runs without ASCII white space, with A-Z as a-z. Columns: doc_id,
    n_shingles (distinct n-grams), component_id (the smallest doc_id that links
    lead to, itself included) and n_links (documents it is linked with, copies
    included). Null and empty texts have no n-grams and link with nothing.
    Neither does a row without a doc_id, whose component_id is null. Rows that
    repeat a doc_id are documents of their own with one name.

    n-grams and sets are compared by 64-bit hashes.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    survey = stored(documents.mapInArrow(_survey, "doc_id long, name long, size long, count long"), "survey")
    frequent = (
        survey.where("count IS NOT NULL").groupBy("name").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "name").limit(FREQUENT_NGRAMS).toPandas()
    )
    ngrams, counts = frequent["name"].to_numpy(np.int64).view(np.uint64), frequent["count"].to_numpy(np.int64)
    order = np.argsort(ngrams)
    rows = survey.where("count IS NULL").drop("count")
    named = documents.where("doc_id IS NOT NULL")
    groups = components(_possible_links(_index(named, ngrams[order], counts[order])))

    classes = stored(
        rows.where("size > 0 AND doc_id IS NOT NULL").groupBy("name", "size").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "classes"
    )
    met = classes.join(groups.withColumnRenamed("node", "name"), "name")
    parts = met.groupBy("root").agg(F.ceil(F.sum("size") / GROUP_NGRAMS).cast("int").alias("parts"))
    members = met.join(parts, "root").select("name", "root", "copies", "parts", F.col("first_id").alias("doc_id"))
    links = stored(_joined_groups(named, members), "links")

    joined = components(links.select("a", "b")).withColumnRenamed("node", "name")
    counted = links.groupBy(F.col("b").alias("name")).agg(F.sum("links").alias("links"))
    known = classes.join(joined, "name", "left").join(counted, "name", "left").withColumn("root", F.coalesce("root", "name"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(smallest, "root").select("name", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = (F.col("size") == 0) | F.col("doc_id").isNull()
    return rows.join(known, "name", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, 0).otherwise(F.col("n_links")).alias("n_links"),
    )


def _joined_groups(documents: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b, links): each set b of a group with its component's first set a, by task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = batch.column("name").to_numpy()
            for block in text_blocks(batch.column("text")):
                sets = ngram_sets(block)
                raw, ends = sets.values.tobytes(), (sets.bounds * 8).tolist()
                found = pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                # A repeated doc_id also brings other texts here.
                right = pa.array(sets.names() == expected[block.first : block.first + block.n_texts])
                part = batch.slice(block.first, block.n_texts)
                kept = [part.column(c) for c in ("root", "name", "copies", "parts")]
                yield pa.RecordBatch.from_arrays([*kept, found], ["root", "name", "copies", "parts", "ngrams"]).filter(right)

    texts = documents.join(members, "doc_id").select("root", "name", "copies", "parts", "text")
    sets = texts.mapInArrow(read, "root long, name long, copies long, parts int, ngrams binary")
    part = F.pmod("name", "parts").cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = sets.withColumn("part", part).select("*", others).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    return dealt.groupBy("root", "low", "high").applyInArrow(_join_group, "a long, b long, links long")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of near copies: that of the smallest doc_id."""
    found = similar_documents(documents)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("dropped"))
    return documents.join(dropped, documents["doc_id"] == dropped["dropped"], "left_anti")
