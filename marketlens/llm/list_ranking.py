"""Running totals along a linked list that is spread over many machines.

In every round some items take over their successors: an item whose coin shows heads
absorbs a next one that shows tails. What is left, about three quarters, is again a
linked list. A list that is short enough is added up by one task, and the absorbed
items then follow round by round from those that took them over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: Items that one task adds up.
SHORT_LIST = 1 << 17


def running_totals(items: DataFrame, values: list[str], short: int = SHORT_LIST) -> DataFrame:
    """(item, *values): the sums of ``values`` over all items before each one.

    ``items`` has item and next (both binary, next null at the end of the list)
    and the ``values``, which are long.
    """
    left, rounds = stored(items.select("item", "next", *values), "list"), []
    while left.count() > short:
        step = stored(_absorb(left, values, len(rounds)), "list")
        rounds.append(step.where("taker IS NOT NULL"))
        left = step.where("taker IS NULL").drop("taker")
    totals = stored(left.coalesce(1).mapInArrow(lambda batches: _added_up(batches, values), totals_schema(values)), "totals")
    for absorbed in reversed(rounds):
        before = totals.select(F.col("item").alias("taker"), *(F.col(v).alias(f"{v} before") for v in values))
        follow = absorbed.join(before, "taker").select("item", *((F.col(v) + F.col(f"{v} before")).alias(v) for v in values))
        totals = stored(totals.unionByName(follow), "totals")
    return totals


def totals_schema(values: list[str]) -> str:
    return ", ".join(["item binary", *(f"{v} long" for v in values)])


def _absorb(left: DataFrame, values: list[str], turn: int) -> DataFrame:
    """One round: the items that stay, and with a ``taker`` those absorbed and their distance from it."""

    def heads(item: str) -> Column:
        return F.xxhash64(F.col(item), F.lit(turn)) % 2 == 0

    takes = F.col("next").isNotNull() & heads("item") & ~heads("next")
    takers = left.where(takes).select(F.col("item").alias("taker"), F.col("next").alias("item"), *(F.col(v).alias(f"{v} of taker") for v in values))
    tails = left.where(~heads("item")).join(takers, "item", "left")
    none, taken = F.lit(None).cast("binary"), F.col("taker").isNotNull()
    longer = F.struct(F.col("taker").alias("item"), "next", *((F.col(v) + F.col(f"{v} of taker")).alias(v) for v in values), none.alias("taker"))
    gone = F.struct("item", "next", *(F.col(f"{v} of taker").alias(v) for v in values), "taker")
    alone = F.struct("item", "next", *values, none.alias("taker"))
    rows = tails.select(F.explode(F.when(taken, F.array(longer, gone)).otherwise(F.array(alone))).alias("row")).select("row.*")
    return rows.unionByName(left.where(heads("item") & ~takes).withColumn("taker", none))


def _added_up(batches: Iterator[pa.RecordBatch], values: list[str]) -> Iterator[pa.RecordBatch]:
    """Totals of a whole list: each item's distance to the end doubles until it is reached."""
    some = [batch for batch in batches if len(batch)]
    if not some:
        return
    table = pa.Table.from_batches(some)
    items = np.array(table.column("item").to_pylist(), object)
    place = {item: k for k, item in enumerate(items)}
    end = len(items)
    follows = np.array([end if x is None else place[x] for x in table.column("next").to_pylist()] + [end])
    own = np.stack([np.append(table.column(v).to_numpy(), 0) for v in values])
    onward = own.copy()
    while (follows != end).any():
        onward += onward[:, follows]
        follows = follows[follows]
    start = np.setdiff1d(np.arange(end), [place[x] for x in table.column("next").to_pylist() if x is not None])
    before = onward[:, start[:1]] - onward[:, :-1]
    yield pa.RecordBatch.from_arrays([table.column("item").combine_chunks(), *map(pa.array, before)], ["item", *values])
